"""Read Excel (.xlsx) feed files as rows of strings.

A workbook is a non-splittable zip archive, and a sheet holds at most 1,048,576 rows. Spark
distributes the workbooks across tasks, and each task streams the first sheet of its workbooks.
"""

import io
import posixpath
import sys
import zipfile
from collections.abc import Collection, Iterator, Sequence
from datetime import datetime, timedelta
from itertools import batched
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cardwatch.schemas import TEXT, build_schema

BATCH_ROWS = 10_000

# This is the only module that runs on executors. Pickle it by value so they don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_workbooks(
    files_df: DataFrame, columns: Sequence[str], time_columns: Collection[str] = ()
) -> DataFrame:
    """Parse workbooks loaded by the `binaryFile` source into data rows, each with its source `path`.

    Cells map to `columns` by position. The header and blank rows are skipped. Numbers in
    `time_columns` are treated as Excel serial dates and formatted as 'YYYY-MM-DD HH:MM:SS'.
    """
    time_indices = {index for index, name in enumerate(columns) if name in time_columns}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                rows = _sheet_rows(content.as_py(), len(columns), time_indices)
                next(rows, None)
                for chunk in batched(rows, BATCH_ROWS):
                    arrays = [
                        pa.array(column, pa.string())
                        for column in zip(*chunk, strict=True)
                    ]
                    yield pa.record_batch(
                        [*arrays, pa.repeat(path, len(chunk))], names=[*columns, "path"]
                    )

    return files_df.select("path", "content").mapInArrow(
        parse_batches, build_schema(**dict.fromkeys([*columns, "path"], TEXT))
    )


def _sheet_rows(
    content: bytes, num_columns: int, time_indices: Collection[int]
) -> Iterator[list[str | None]]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        shared_strings = _shared_strings(archive)
        epoch = _date_epoch(workbook)
        for row in _iter_elements(archive, _first_sheet(archive, workbook), "row"):
            values, index = [None] * num_columns, -1
            for cell in row.iterfind("{*}c"):
                index = _column_index(cell.get("r")) if cell.get("r") else index + 1
                if index < num_columns:
                    values[index] = _cell_text(
                        cell, shared_strings, epoch if index in time_indices else None
                    )
            if any(value is not None for value in values):
                yield values


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _first_sheet(archive: zipfile.ZipFile, workbook: ElementTree.Element) -> str:
    sheet = workbook.find("{*}sheets/{*}sheet")
    rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = next(rel.get("Target") for rel in relationships if rel.get("Id") == rel_id)
    return posixpath.join("xl", target).lstrip("/")


def _date_epoch(workbook: ElementTree.Element) -> datetime:
    uses_1904_epoch = any(
        props.get("date1904") in ("1", "true")
        for props in workbook.iterfind("{*}workbookPr")
    )
    return datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    part = "xl/sharedStrings.xml"
    return (
        [_rich_text(item) for item in _iter_elements(archive, part, "si")]
        if part in archive.namelist()
        else []
    )


def _rich_text(item: ElementTree.Element) -> str:
    return "".join(
        node.text or ""
        for node in [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    )


def _column_index(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _cell_text(
    cell: ElementTree.Element, shared_strings: list[str], epoch: datetime | None
) -> str | None:
    if (inline_string := cell.find("{*}is")) is not None:
        return _rich_text(inline_string)
    cell_type = cell.get("t", "n")
    value = cell.findtext("{*}v") or None
    if value and cell_type == "s":
        return shared_strings[int(value)]
    if (
        value
        and cell_type == "n"
        and epoch
        and 0 <= float(value) < (datetime.max - epoch).days
    ):
        return str(epoch + timedelta(seconds=round(float(value) * 86_400)))
    return value
