"""Edge-case lake files and a slow reference parser built on Python's csv module."""

import csv
import io
import math
import re
from typing import NamedTuple

from fleetgauge.schemas import BIGINT, HOST_FILE_SCHEMA, TEXT, VM_FILE_SCHEMA

VM_HEADER = ",".join(VM_FILE_SCHEMA.names)
HOST_HEADER = "\t".join(HOST_FILE_SCHEMA.names)

# These files are synthetic, and most are intentionally malformed.
EDGE_CASE_FILES = [
    (
        "quoted",
        "csv",
        f'{VM_HEADER}\n"a,b","h ""1""",1,0.5,"two\n\nlines\r\n"\n"NA","",1,"2",""""\n',
    ),
    (
        "crlf",
        "csv",
        f'\ufeff\r\n\r\n{VM_HEADER}\r\n\r\nvm,h,1,1,"end"\r\nvm,h,1,1,no line end',
    ),
    (
        "plain",
        "csv",
        f'{VM_HEADER}\n vm ,C:\\dir\\,1,1,5" disk\n#vm, NA,1,1,\ufeff移行😀\n  \n,,,,\n',
    ),
    ("lengths", "csv", f"{VM_HEADER}\nshort\nshort\nlong,h,1,1,x,y\nlong,h,1,1,x,\n"),
    ("good numbers", "csv", f"{VM_HEADER}\nok,h, +1 , -.5e1 \nok,h,nan,#N/A\n"),
    (
        "bad numbers",
        "csv",
        f"{VM_HEADER}\nno,h,1.0\nno,h,{2**63}\nno,h,1,1e999\nno,h, \n",
    ),
    ("long field", "csv", VM_HEADER + '\nvm,h,1,1,"' + 'a ""b"",\n' * 9_000 + '"\n'),
    (
        "quoted header",
        "csv",
        ",".join(f'"{name}"' for name in VM_FILE_SCHEMA.names) + "\nvm\n",
    ),
    ("header again", "csv", f"{VM_HEADER}\n{VM_HEADER}\n"),
    ("header only", "csv", VM_HEADER),
    ("lower header", "csv", f"{VM_HEADER.lower()}\nvm\n"),
    ("longer header", "csv", f"{VM_HEADER},\nvm\n"),
    ("wrong layout", "tsv", f"{VM_HEADER}\nvm\n"),
    (
        "hosts",
        "tsv",
        f'{HOST_HEADER}\n\t"a\tb"\th,1\tm\tc\t512\n\t\nvc\tc\th\tm\tc\tunknown\te\n',
    ),
    (
        "default format",
        None,
        f"{HOST_HEADER}\nvc\tc\th\tm\tc\t1d\nvc\tc\th\tm\tc\t5.\n",
    ),
    ("nothing", "csv", ""),
    ("no text", None, None),
    ("only line ends", "tsv", "\ufeff\n\r\n"),
    ("workbook", "xlsx", f"{VM_HEADER}\nvm\n"),
    ("upper format", "CSV", None),
]

_NULL_VALUES = {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan"}


class Reading(NamedTuple):
    outcome: str
    rows: list[tuple] = []
    rejected: int = 0


def parse_reference(file_format: str | None, text: str | None) -> Reading:
    if file_format not in ("csv", "tsv", None):
        return Reading("unsupported_format")
    separator, schema = (
        (",", VM_FILE_SCHEMA) if file_format == "csv" else ("\t", HOST_FILE_SCHEMA)
    )
    lines = io.StringIO((text or "").removeprefix("\ufeff"), newline="")
    records = [record for record in csv.reader(lines, delimiter=separator) if record]
    if not records:
        return Reading("empty")
    if records[0] != schema.names:
        return Reading("bad_header")

    rows = []
    for record in records[1:]:
        padded = record + [""] * (len(schema) - len(record))
        try:
            rows.append(
                tuple(
                    _parse_value(text, field.dataType)
                    for text, field in zip(padded, schema, strict=True)
                )
            )
        except ValueError:
            continue
    return Reading("loaded", rows, len(records) - 1 - len(rows))


def _parse_value(text, data_type):
    if text in _NULL_VALUES:
        return None
    if data_type == TEXT:
        return text
    value = int(text) if data_type == BIGINT else float(text)
    in_range = (
        -(2**63) <= value < 2**63 if data_type == BIGINT else math.isfinite(value)
    )
    if not in_range or not re.fullmatch("[-+ .eE0-9]+", text):
        raise ValueError(text)
    return value
