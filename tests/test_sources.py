"""Tests for versioned tables, scratch storage, daily feed files and the CSV export."""

import zipfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cardwatch.schemas import LONG, MART, OPERATION, build_schema
from cardwatch.session import run_concurrently
from cardwatch.sources import export
from cardwatch.sources.feeds import BLACKLIST, TERMINALS, TRANSACTIONS, Inbox
from cardwatch.sources.files import Location
from cardwatch.sources.literals import create_local_df
from cardwatch.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from cardwatch.sources.table import Table
from tests.support import (
    DAY,
    parse_timestamp,
    to_multiset,
    march,
    make_transaction,
    settings,
    table,
    write_part,
)

ID_SCHEMA = build_schema(id=LONG)


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_append_and_replace_keep_old_versions_readable(spark, folder):
    id_table = Table(folder, ID_SCHEMA).create()
    id_table.append(spark.range(2), "first")
    snapshot_df = id_table.read()
    id_table.append(spark.range(2), "first")
    id_table.replace(spark.range(10, 12))
    id_table.append(spark.range(20, 21), "second")

    assert collect_sorted_ids(id_table.read()) == [10, 11, 20]
    assert (
        collect_sorted_ids(id_table.read(version=1))
        == collect_sorted_ids(snapshot_df)
        == [0, 1]
    )
    assert (id_table.version(), id_table.labels()) == (3, {"first", "second"})


def test_failed_and_uncommitted_writes_are_rolled_back(spark, folder):
    id_table = Table(folder, ID_SCHEMA)
    failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('made to fail'), id) AS id"
    )
    with pytest.raises(Exception, match="made to fail"):
        id_table.append(failing_df, "label")
    with id_table.draft(spark.range(3)) as staged_write:
        assert collect_sorted_ids(staged_write.read()) == [0, 1, 2]
        assert id_table.read().isEmpty()
    assert (id_table.version(), id_table.labels()) == (0, set())
    assert not Path(staged_write.staging.path).exists()


def test_orphaned_staging_dir_is_logged_but_not_read_or_deleted(
    spark, folder, tmp_path, caplog
):
    orphaned_dir = tmp_path / "_staging-killed"
    spark.range(5).write.parquet(str(orphaned_dir / "rows"))
    id_table = Table(folder, ID_SCHEMA)
    id_table.append(spark.range(1))
    assert collect_sorted_ids(id_table.read()) == [0]
    assert orphaned_dir.exists()
    assert str(orphaned_dir) in caplog.text


def test_conflicting_concurrent_commit_is_rejected(spark, folder):
    id_table = Table(folder, ID_SCHEMA)
    with id_table.draft(spark.range(1)) as staged_write:
        id_table.append(spark.range(5, 6))
        with pytest.raises(FileExistsError):
            staged_write.publish()
    assert collect_sorted_ids(id_table.read()) == [5]


def test_table_reads_initial_rows_in_place_and_filters_by_day(spark, folder, tmp_path):
    initial_rows = [make_transaction("2021-02-01 10:00"), make_transaction("10:00")]
    appended_rows = [make_transaction("11:00"), make_transaction(None)]
    write_part(tmp_path / "opening.parquet", "fact_transactions", initial_rows)
    Table(folder / "facts", OPERATION, "trans_date").create(
        str(tmp_path / "opening.parquet")
    )

    reopened = Table(folder / "facts", OPERATION, "trans_date").create()
    reopened.append(table(spark, "fact_transactions", appended_rows))
    assert to_multiset(reopened.read()) == to_multiset(initial_rows + appended_rows)
    assert to_multiset(reopened.read(opening_rows=False)) == to_multiset(appended_rows)
    assert to_multiset(reopened.read(F.col("day") == DAY)) == to_multiset(
        [initial_rows[1], appended_rows[0]]
    )
    with pytest.raises(ValueError, match="holds"):
        Table(folder / "facts", ID_SCHEMA).create()


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        scratch_file = Location(spark, scoped_df.inputFiles()[0])
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert collect_sorted_ids(outer_df) == [0, 1, 2]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_checkpoint_folder(configured_session).path == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("line_breaks", [False, True])
def test_csv_reader_maps_columns_by_position_and_parses_date_from_filename(
    folder, tmp_path, line_breaks
):
    header = "any;names;at;all;in;the;header"
    (tmp_path / "transactions_01032021.txt").write_bytes(
        f'{header}\r\n1; t ;1,5;"a;""b""";\tТИП;;x\r\n'.encode()
    )
    (tmp_path / "transactions_02032021.txt").mkdir()
    for part in "23":
        (tmp_path / "transactions_02032021.txt" / f"part-{part}").write_text(
            f"{header}\n{part};;;;;;\n"
        )
    for ignored_name in (
        "transactions_01032021.txt.backup",
        "transactions_32032021.txt",
        "transactions_132021.txt",
    ):
        (tmp_path / ignored_name).write_text(f"{header}\n9;;;;;;\n")

    assert to_multiset(
        Inbox(folder, line_breaks).everything(TRANSACTIONS).rows
    ) == to_multiset(
        [
            ("1", " t ", "1,5", 'a;"b"', "\tТИП", None, "x", DAY),
            *[(part, *[None] * 6, march(2)) for part in "23"],
        ]
    )
    assert Inbox(folder).read(TRANSACTIONS, [march(9)]).isEmpty()
    assert Inbox(folder).everything(TERMINALS).days == []


@pytest.mark.parametrize(
    ("options", "serial"), [("", 44256), ('<workbookPr date1904="1"/>', 42794)]
)
def test_xlsx_reader_returns_first_sheet_as_strings(folder, tmp_path, options, serial):
    namespaces = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="urn:links"'
    rows = [
        '<c r="A1" t="s"><v>0</v></c>',
        f'<c r="A2" s="1"><v>{serial}.5</v></c><c r="B2" t="s"><v>1</v></c><c r="AA2"><v>1</v></c>',
        '<c r="B3" t="inlineStr"><is><t xml:space="preserve"> padded </t></is></c>',
        '<c r="A4" s="1"/>',
        '<c t="str"><v>2021-03-02</v></c><c><v>123</v></c>',
    ]
    parts = {
        "xl/workbook.xml": f'<workbook {namespaces}>{options}<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<all><one Id="a" Target="other.xml"/><one Id="b" Target="/xl/first.xml"/></all>',
        "xl/sharedStrings.xml": f"<sst {namespaces}><si><t>date</t></si><si><r><t>пас</t></r><r><t>порт</t></r></si></sst>",
        "xl/first.xml": f"<worksheet {namespaces}><sheetData><row>{'</row><row>'.join(rows)}</row></sheetData></worksheet>",
    }
    with zipfile.ZipFile(tmp_path / "passport_blacklist_03032021.xlsx", "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)

    expected = [
        ("2021-03-01 12:00:00", "паспорт"),
        (None, " padded "),
        ("2021-03-02", "123"),
    ]
    assert to_multiset(Inbox(folder).read(BLACKLIST, [march(3)])) == to_multiset(
        (*row, march(3)) for row in expected
    )


def test_export_is_sorted_across_files_and_round_trips(spark, folder, monkeypatch):
    # Synthetic names with characters that could break CSV encoding or parsing.
    names = [
        "Фамилия Имя ",
        "  ",
        'a;"b"',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash\\",
        "#hash",
        "\ttab",
        '"',
    ]
    alerts = [
        (
            parse_timestamp(f"10:{minute * 7 % 20:02d}:00.00000{minute % 3}"),
            None if minute % 5 else "0000 1",
            name,
            None,
            "type",
            DAY,
        )
        for minute in range(20)
        for name in names
    ]
    monkeypatch.setattr(export, "ROWS_PER_FILE", 10)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_dir = export.export_alerts(create_local_df(spark, alerts, MART), folder)
    empty_export_dir = export.export_alerts(create_local_df(spark, [], MART), folder)

    exported_rows = export.read_export(export_dir).orderBy("alert_no").collect()
    assert len(export_dir.find("*.csv")) > 17
    assert to_multiset(row[1:] for row in exported_rows) == to_multiset(alerts)
    assert [(row.alert_no, row.event_dt) for row in exported_rows] == list(
        enumerate(sorted(alert[0] for alert in alerts), start=1)
    )
    assert export.read_export(empty_export_dir).isEmpty()
    assert (
        empty_export_dir / empty_export_dir.find("*.csv")[0]
    ).read_text() == ";".join(MART.names) + "\n"
