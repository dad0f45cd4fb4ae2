"""Tests for reading source files from disk. All file contents, including the corrupt ones, are synthetic."""

import pytest
from droveway.sources.directories import read_directory
from droveway.vocabulary import PERMIT_HEADERS
from tests.examples import make_permit, make_permit_file, write_files
from tests.support import assert_rows, table

HEADERS = list(PERMIT_HEADERS)
SINGLE_PERMIT_FILE = make_permit_file([make_permit()])

FILE_CASES = {
    "plain_2021.txt": (
        "complete",
        make_permit_file(
            [
                make_permit(),
                make_permit(),
                make_permit(permit_id="G2", species="BÚFALINA"),
            ]
        ),
    ),
    "with space+plus 2024.txt": (
        "complete",
        make_permit_file([make_permit(permit_id="G3")], ["NOTE", *reversed(HEADERS)]),
    ),
    "windows_2022.txt": (
        "complete",
        "\N{BYTE ORDER MARK}"
        + (SINGLE_PERMIT_FILE + " \xa0\n\n2022|1\n").replace("\n", "\r\n"),
    ),
    "quoted_2022.txt": (
        "complete",
        make_permit_file(
            [make_permit(permit_id='"a|""b"""', origin_sit='1"2', dest_sit='""')]
        ),
    ),
    "open_quote_2022.txt": (
        "complete",
        make_permit_file([make_permit(permit_id='"never closed'), make_permit()]),
    ),
    "header_only_2023.txt": ("complete", make_permit_file([])),
    "_underscore_2024.txt": ("complete", SINGLE_PERMIT_FILE),
    f".point {'ñ' * 100} 2024.txt": ("complete", SINGLE_PERMIT_FILE),
    "empty_2024.txt": ("incomplete", ""),
    "_old/copy_2023.txt": ("ignored", SINGLE_PERMIT_FILE),
    "twice_2023.txt": (
        "incomplete",
        "NUMERO_GUIA|NUMERO_GUIA| ESPECIE\nfirst|second|bovina\n||\n",
    ),
    "latin_2023.txt": ("unreadable", SINGLE_PERMIT_FILE.encode("latin-1")),
    "surplus_2023.txt": ("unreadable", SINGLE_PERMIT_FILE + "|" * len(HEADERS)),
    "blank_header_2023.txt": ("unreadable", "\n" + SINGLE_PERMIT_FILE),
    "no_digits.txt": ("ignored", SINGLE_PERMIT_FILE),
    "upper_2023.TXT": ("ignored", SINGLE_PERMIT_FILE),
    "other_2023.csv": ("ignored", SINGLE_PERMIT_FILE),
    "old/copy_2023.txt": ("ignored", SINGLE_PERMIT_FILE),
}
FILES = {
    name: content.encode() if isinstance(content, str) else content
    for name, (_, content) in FILE_CASES.items()
}

# Interleave the files and leave large gaps between line IDs so that each line of a file falls in a separate block.
ARCHIVE_ROWS = [
    {
        "line_id": 100_000 * line_no + file_no - 250_000,
        "file_name": name,
        "line_bytes": line,
    }
    for file_no, (name, content) in enumerate(FILES.items())
    for line_no, line in enumerate(content.split(b"\n"))
]


def test_read_directory_uses_highest_priority_headers(spark, tmp_path):
    directory_files = {
        "info/SLAUGHTERHOUSE.txt": "Nombre| id_planta |Id_Pb|Latitud \n Peñón |9|1.0|3,5|surplus\n\nShort\n",
        "info/CATTLE_FAIR.txt": "ID_CC|LONGITUD\r\n007|-76.5\r\n",
        "info/OTHER.txt": "NOTHING\n",
    }
    folder = write_files(
        tmp_path,
        {name: content.encode("latin-1") for name, content in directory_files.items()},
    )
    expected = [
        ("SLAUGHTERHOUSE", 1, "1", "Peñón", 3.5, None),
        ("SLAUGHTERHOUSE", 2, None, "Short", None, None),
        ("CATTLE_FAIR", 1, "007", None, None, -76.5),
    ]
    assert_rows(read_directory(spark, folder), expected)


def test_missing_key_column_raises_error_with_file_name(spark, tmp_path):
    folder = write_files(tmp_path, {"info/CATTLE_FAIR.txt": "CODIGO|NOMBRE\n1|Feria\n"})
    with pytest.raises(ValueError, match="CATTLE_FAIR.txt.*CODIGO"):
        read_directory(spark, folder)
