"""Pure Python reference implementation of file parsing and schema inference for uploads."""

import csv
import datetime as dt
import io
import json
import re
from dataclasses import dataclass

from pyspark.sql.types import StructType

from tests.support.tables import is_missing

csv.field_size_limit(2**30)

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


@dataclass
class Table:
    names: list[str]
    types: list[str]
    rows: list[list]

    @property
    def numeric(self) -> list[str]:
        return [
            n
            for n, t in zip(self.names, self.types)
            if t in ("int", "bigint", "double")
        ]

    def complete(self, columns) -> dict[int, list]:
        """Return the given columns of rows with no null or NaN, keyed by 1-based row number."""
        positions = [self.names.index(name) for name in columns]
        return {
            row_number: [row[i] for i in positions]
            for row_number, row in enumerate(self.rows, 1)
            if not any(map(is_missing, row))
        }


def parse_value(text: str | None, dtype: str):
    """Parse ``text`` as ``dtype``, returning None if it is empty or invalid."""
    if not text or dtype == "string":
        return text or None
    limits = {"int": 2**31, "bigint": 2**63, "decimal": 10**38}
    base_type = dtype.partition("(")[0]
    if base_type in limits:
        is_valid = (
            re.fullmatch(r"[+-]?[0-9]+", text)
            and -limits[base_type] <= int(text) < limits[base_type]
        )
        return int(text) if is_valid else None
    if base_type == "double":
        return float(text) if re.fullmatch(f"{NUMBER_PATTERN}|NaN", text) else None
    if base_type == "boolean":
        return {"true": True, "false": False}.get(text)
    date_format = "%Y-%m-%d" if base_type == "date" else "%Y-%m-%d %H:%M:%S"
    try:
        timestamp = dt.datetime.strptime(text, date_format).replace(tzinfo=dt.UTC)
    except ValueError:
        return None
    if timestamp.strftime(date_format) != text:
        return None
    return timestamp.date() if base_type == "date" else timestamp


def parse_delimited_lines(text: str, sep: str) -> list[list[str]]:
    lines = (
        line for line in re.split(r"\r?\n", text.removeprefix("\ufeff")) if line.strip()
    )
    return [next(csv.reader([line], delimiter=sep)) for line in lines]


def parse_csv_records(text: str) -> list[list[str]]:
    reader = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    return [fields for fields in reader if len(fields) > 1 or "".join(fields).strip()]


def cast_fields(fields: list[str], types: list[str]) -> list:
    return [
        parse_value(text, dtype)
        for text, dtype in zip(fields + [None] * len(types), types)
    ]


def parse_file_rows(files: list[dict], ddl: str, parser) -> list[dict]:
    """Parse a table of raw files into typed records, each tagged with its ``file_id``."""
    schema = StructType.fromDDL(ddl)
    types = [field.dataType.simpleString() for field in schema]
    return [
        {
            "file_id": file["file_id"],
            **dict(zip(schema.names, cast_fields(fields, types))),
        }
        for file in files
        for fields in parser(file["file_text"])[1:]
    ]


def parse_json_objects(text: str) -> list[dict] | None:
    try:
        value, _ = json.JSONDecoder().raw_decode(text.removeprefix("\ufeff").lstrip())
    except ValueError:
        return None
    objects = value if isinstance(value, list) else [value]
    return objects if all(isinstance(element, dict) for element in objects) else None


def parse_pdf_pages(content: bytes) -> list[str] | None:
    text = content.decode("latin-1")
    if not text.startswith("%PDF-") or not text.rstrip().endswith("%%EOF"):
        return None
    pages = []
    for stream in re.findall(r"\nstream\n(.*?)\nendstream", text, re.DOTALL):
        lines = [
            line[1 : line.rindex(") Tj")]
            for line in stream.split("\n")
            if ") Tj" in line
        ]
        pages.append(" ".join(re.sub(r"\\(.)", r"\1", " ".join(lines)).split()))
    return pages


def file_extension(upload: dict) -> str:
    return upload["file_name"].split(".")[-1].lower()


def load_upload(upload: dict) -> Table | None:
    """Parse an upload into a table, returning None if it is unsupported or unreadable."""
    extension = file_extension(upload)
    content = upload["file_bytes"]
    text = content.decode(errors="replace")
    if extension in ("csv", "txt"):
        return build_delimited_table(
            parse_delimited_lines(text, "," if extension == "csv" else "\t")
        )
    if extension == "json" and (objects := parse_json_objects(text)) is not None:
        return _build_json_table(objects)
    if extension == "pdf" and (pages := parse_pdf_pages(content)) is not None:
        return Table(["pdf_content"], ["string"], [[page] for page in pages])
    return None


def build_delimited_table(lines: list[list[str]]) -> Table | None:
    if not lines:
        return None
    header, *rows = lines
    lower_names = [name.lower() for name in header]
    names = [
        (
            f"_c{i}"
            if not name
            else f"{name}{i}" if lower_names.count(name.lower()) > 1 else name
        )
        for i, name in enumerate(header)
    ]
    columns = [
        [row[i] for row in rows if i < len(row) and row[i]] for i in range(len(header))
    ]
    types = [_infer_text_type(values) for values in columns]
    return Table(names, types, [cast_fields(fields, types) for fields in rows])


def _infer_text_type(values: list[str]) -> str:
    for dtype in ("int", "bigint", "decimal", "double", "date", "timestamp", "boolean"):
        if values and all(parse_value(value, dtype) is not None for value in values):
            return (
                _infer_decimal_type(map(int, values)) if dtype == "decimal" else dtype
            )
    return "string"


def _infer_decimal_type(numbers) -> str:
    return f"decimal({max(len(str(abs(number))) for number in numbers)},0)"


def _build_json_table(objects: list[dict]) -> Table:
    names = sorted({key for record in objects for key in record})
    types = {
        name: _infer_json_type([record.get(name) for record in objects])
        for name in names
    }

    def cast_field(record: dict, name: str):
        value = record.get(name)
        return float(value) if types[name] == "double" and value is not None else value

    return Table(
        names,
        [*types.values()],
        [[cast_field(row, name) for name in names] for row in objects],
    )


def _infer_json_type(values: list) -> str:
    values = [value for value in values if value is not None]
    python_types = "+".join(sorted({type(value).__name__ for value in values}))
    if python_types == "int" and any(not -(2**63) <= value < 2**63 for value in values):
        return _infer_decimal_type(values)
    if python_types == "list":
        return f"array<{_infer_json_type(sum(values, []))}>"
    if python_types == "dict":
        keys = sorted({key for value in values for key in value})
        fields = [
            f"{key}:{_infer_json_type([value.get(key) for value in values])}"
            for key in keys
        ]
        return f"struct<{','.join(fields)}>"
    scalar_types = {
        "bool": "boolean",
        "int": "bigint",
        "float": "double",
        "float+int": "double",
    }
    return scalar_types.get(python_types, "string")
