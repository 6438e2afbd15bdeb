"""Alert type labels. Downstream consumers of the mart depend on these exact strings."""

AMOUNT_GUESSING = "Подбор суммы"
DIFFERENT_CITIES = "Операции в разных городах в течении часа"
BLOCKED_PASSPORT = "Операция по заблокированному паспорту"
EXPIRED_PASSPORT = "Операция по просроченному паспорту"
ENDED_CONTRACT = "Операция при недействующем договоре"
