"""Convert conversation records with mixed layouts into templated training text with a loss mask."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardwatch.llm.arrays import SLICE_BYTES
from cardwatch.llm.chat_layouts import ASSISTANT, LAYOUTS, Layout, RecordReader
from cardwatch.llm.chat_template import BEGIN, render_turn

RECORDS_PER_SECTION = 1024
MAX_PART_CHARS = 1 << 20

TURN_TYPE = pa.struct([("role", pa.string()), ("text", pa.string())])
CANONICAL_SCHEMA = pa.schema(
    dict(
        conv_id=pa.int64(),
        position=pa.int64(),
        fingerprint=pa.string(),
        layout=pa.string(),
        turns=pa.list_(TURN_TYPE),
    )
)
SPAN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64())])
FORMATTED_SCHEMA = pa.schema(
    dict(
        conv_id=pa.int64(),
        section=pa.int64(),
        part=pa.int64(),
        text=pa.string(),
        loss_spans=pa.list_(SPAN_TYPE),
    )
)


def extract_canonical_turns(
    records_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return each record's `conv_id`, `position`, schema `fingerprint`, matched `layout` and `turns`.

    `records_df` contains `conv_id`, a JSON `record` with some or all of the conversation's turns, and the record's
    `position` in the conversation. The layout matching the most fields is selected, with ties broken by list order.

    Null fields are treated as missing. If a message has only a role or only text, the other defaults to empty. Null
    records, invalid JSON and unknown layouts produce a null `layout` and no turns; group these by `fingerprint` to
    find unsupported layouts. Rows are parsed independently, extra columns are ignored, and empty input returns no rows.
    """

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = RecordReader(layouts)
        for batch in filter(len, batches):
            columns = zip(*map(reader.read, batch["record"].to_pylist()), strict=True)
            yield pa.record_batch(
                [batch["conv_id"], batch["position"], *map(list, columns)],
                schema=CANONICAL_SCHEMA,
            )

    input_df = records_df.select(
        *[F.col(name).cast("long") for name in ("conv_id", "position")], "record"
    )
    return input_df.mapInArrow(parse_batches, from_arrow_schema(CANONICAL_SCHEMA))


def format_conversations(
    canonical_df: DataFrame, max_part_chars: int = MAX_PART_CHARS
) -> DataFrame:
    """Render the output of `extract_canonical_turns` as `conv_id`, `section`, `part`, `text` and `loss_spans`.

    Loss spans (zero-based `start` and `length`, in code points) cover exactly the assistant messages in `text`.
    A typical conversation produces one row. To spread large conversations across tasks and limit memory usage,
    each range of 1,024 positions forms a section, which is split at turn boundaries into parts of about
    `max_part_chars`. Each row is well-formed on its own, and ordering by `section` and `part` recovers all turns.

    Turns are sorted by position (nulls first), index within the record, role and text. Duplicate records produce
    duplicate turns. All records with a null ID form one conversation. Conversations without turns are omitted.
    """
    section = F.floor(F.col("position") / RECORDS_PER_SECTION).alias("section")
    return (
        canonical_df.select(
            "conv_id", section, "position", F.posexplode("turns").alias("place", "turn")
        )
        .select("conv_id", "section", "position", "place", "turn.*")
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "position", "place", "role", "text")
        .mapInArrow(
            lambda batches: _batch_parts(_iter_parts(batches, max_part_chars)),
            from_arrow_schema(FORMATTED_SCHEMA),
        )
    )


def _iter_parts(batches: Iterable[pa.RecordBatch], max_chars: int) -> Iterator[dict]:
    turns = (turn for batch in batches for turn in batch.to_pylist())
    for (conv_id, section), section_turns in groupby(
        turns, itemgetter("conv_id", "section")
    ):
        for part, (text, spans) in enumerate(_render_turns(section_turns, max_chars)):
            yield {
                "conv_id": conv_id,
                "section": section,
                "part": part,
                "text": text,
                "loss_spans": spans,
            }


def _render_turns(
    turns: Iterable[dict], max_chars: int
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    fragments, num_chars, spans = [], len(BEGIN), []
    for turn in turns:
        opening, message, closing = render_turn(turn["role"], turn["text"])
        if fragments and num_chars + len(message) > max_chars:
            yield BEGIN + "".join(fragments), spans
            fragments, num_chars, spans = [], len(BEGIN), []
        if turn["role"] == ASSISTANT:
            spans.append((num_chars + len(opening), len(message)))
        fragments += opening, message, closing
        num_chars += len(opening) + len(message) + len(closing)
    yield BEGIN + "".join(fragments), spans


def _batch_parts(parts: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, num_chars = [], 0
    for part in parts:
        buffer.append(part)
        num_chars += len(part["text"])
        if num_chars >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, FORMATTED_SCHEMA)
            buffer, num_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, FORMATTED_SCHEMA)
