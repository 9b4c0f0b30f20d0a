"""Edge-case rows to add to the sample tables. All data, including malformed text, is synthetic."""

import bz2
import datetime as dt
import gzip
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_flow_line, utc_timestamp, make_line_rows

MIB = 1024 * 1024

FLOW_LINES = [
    *(
        make_flow_line(phone, 5, 7, "")
        for phone in ["", "1", "13", "136", " 136", "电话号码", "😀a"]
    ),
    *(
        make_flow_line("139001", up, 1)
        for up in ["+7", "007", "-9", "-0", 2**40, "0" * 30 + "5"]
    ),
    *(
        make_flow_line("139001", up, 1)
        for up in ["", " 1", "1 ", "1.0", "1e3", "٣", "+", 2**63]
    ),
    make_flow_line("139001", 1, "2\u2028"),
    make_flow_line("150", 5, -5, "10.9.9.9") + "\t\t",
    "1\t150\t10.9.9.8\tWWW.EXAMPLE.ORG\tlabel\t3\t-3\t404",
    "1\t151\t10.9.9.8\tİ.example.org\t3\t4\t0200",
    "7\t8\tx",
    "7\t8",
    "\t\t\t",
    "",
    None,
]


def _make_request_line(
    timestamp: str, target: str = "/", client: str = "192.0.2.1", rest: str = "200 5"
) -> str:
    return f'{client} - - [{timestamp}] "GET {target} HTTP/1.1" {rest} "-" "Agent/1.0  (x)"'


ACCESS_LINES = [
    _make_request_line("30/Apr/2024:23:45:00 +0000", "/second"),
    _make_request_line("01/May/2024:05:15:00 +0530", "/tie"),
    _make_request_line("01/May/2024:00:15:00 +0000", "/exactly-the-gap?x?y"),
    _make_request_line("30/Apr/2024:19:45:01 -0500", "/after-the-gap"),
    _make_request_line("31/Dec/1969:23:59:59 +0000", client=""),
    _make_request_line("29/Feb/2024:00:00:00 -0000", rest="4040 " + "9" * 19),
    _make_request_line("29/Feb/2024:00:00:00 +1800", rest="404 -"),
    _make_request_line("01/Jan/1500:00:00:00 +0000", rest="+50 +5"),
    *(
        _make_request_line(f"{day}:00:00:00 +0000")
        for day in ["31/Apr/2024", "29/Feb/2023", "00/Apr/2024"]
    ),
    *(
        _make_request_line(f"{day}:00:00:00 +0000")
        for day in ["1/Apr/2024", "01/APR/2024", "29/Feb/1500"]
    ),
    *(
        _make_request_line(f"01/Apr/2024:{time}")
        for time in ["24:00:00 +0000", "00:00:60 +0000"]
    ),
    *(
        _make_request_line(f"01/Apr/2024:00:00:00 {zone}")
        for zone in ["+2300", "+0060", "Z", "+00:00"]
    ),
    "a b c d e f g h i j k   ",
    " a b c d e f g h i j k",
    " " * 14,
    "",
    None,
]

TEXT_LINES = [
    "\ufeffmarked red  fish ",
    ' "quoted" back\\slash null tab\there\t \t',
    "\uff5e \U0001f600 e\u0301 é no\u00a0break line\u2028separator \x00 \x85",
    "   ",
    "",
    None,
]

URL_LINES = [
    "HTTP://EXAMPLE.ORG",
    "http://exampleXorg.test:80/?next=https://example.net&example.com",
    "/path?u=ftp://Example.com#example.org",
    "://",
    "\thost",
    "http://\uff5e.test",
    "http://\U0001f600.test",
    *["http://example.org/same"] * 300,
    "",
    None,
]

ORDER_LINES = [
    *(
        f"X1\tP1\t{amount}"
        for amount in ["007", "+2", "-0", 2**31 - 1, 2**31 - 1, -(2**31)]
    ),
    *(f"X2\tP2\t{amount}" for amount in [2**31, " 1", "1.5", "\textra", "1\textra"]),
    *(f"\t{pid}\t1" for pid in ["", "000", " 0 77", "P3", "P4", "nobody"]),
    "X3\tP1\t\t",
    "\t\t",
    "",
    None,
]

SMALL_FILES = {
    "top.txt": b"\xef\xbb\xbfone\r\ntwo\rthree\n\nbad\xff \xe4\xb8\nlast",
    "odd/only mark": b"\xef\xbb\xbf",
    "odd/mark and end": b"\xef\xbb\xbf\r\n",
    "odd/a+b%20c=d é[1] 10:30.txt": b"x\x0b\x0c\xc2\x85y\r\r\n",
    "odd/_a=b": b"hidden",
    "odd/_metadata": b"hidden",
    "odd/.hidden/deep/file": b"hidden",
    "empty/only/file": b"",
}

# File names that Spark's readers would skip or misread if restored unchanged.
FILE_FORMAT_EDGE_CASES = {
    "in/notes.gz": b"plain text",
    "in/packed.gz": gzip.compress(b"gzip words\n"),
    "in/packed.bz2": bz2.compress(b"bzip2 words"),
    "in/packed.deflate": zlib.compress(b"deflated words"),
    "in/cut.gz": gzip.compress(b"cut short on purpose")[:-5],
    "in/b.txt._COPYING_": b"copying words",
    "in._COPYING_/~": b"tilde",
    "~_in/notes.gz~": b"more tildes",
}


def _multi_file_line_rows(*files: tuple) -> list[dict]:
    """Build line rows from (path, day, modified_at, lines) tuples, with sparse and negative IDs."""
    return [
        row
        for file_number, (path, day, modified_at, lines) in enumerate(files, 1)
        for row in make_line_rows(
            lines, path, (-1) ** file_number * file_number * 10**12, day, modified_at
        )
    ]


def _file_listing_rows(path: str, *sizes) -> list[dict]:
    """Build a file's rows for the three listing snapshots; a size of ``...`` marks it as absent."""
    return [
        {
            "file_path": path,
            "listed_at": utc_timestamp(day),
            "byte_count": size,
            "modified_at": None,
        }
        for day, size in zip([15, 22, 29], sizes)
        if size is not ...
    ]


def _edge_case_tables() -> dict[str, list[dict]]:
    line_a = make_flow_line("138001", 1, 2)
    line_b = make_flow_line("138002", 3, 4)
    quota_lines = [
        make_flow_line("137009", up * MIB, 0, "") for up in (30, 25, -40, 60)
    ]
    return {
        "flow_log": _multi_file_line_rows(
            ("odd.log", 3, None, FLOW_LINES),
            ("copies/b", 5, utc_timestamp(6), [line_a, line_a, line_b]),
            ("copies/a", 5, utc_timestamp(6), [line_b, line_a, None, line_a]),
            ("copies/0", 5, utc_timestamp(6, 23), [line_a, line_b, line_a]),
            ("copies/not", 5, utc_timestamp(7), [line_a, line_b, line_b]),
            ("nothing", 5, None, [None]),
            ("quota/april", 2, None, quota_lines),
            ("quota/march", 0, utc_timestamp(1, month=5), quota_lines[::-1]),
        ),
        "text_lines": _multi_file_line_rows(
            ("no folder", 1, None, TEXT_LINES), ("blank/a", 2, None, [" ", ""])
        ),
        "url_log": _multi_file_line_rows(("odd.log", 1, None, URL_LINES)),
        "access_log": _multi_file_line_rows(("odd.log", 1, None, ACCESS_LINES)),
        "order_lines": _multi_file_line_rows(
            ("join/x y%41+/order", 1, utc_timestamp(3), ORDER_LINES),
            ("join/later/order.tsv", 1, utc_timestamp(20), ORDER_LINES),
            ("join/latest/order.", 1, utc_timestamp(30), ORDER_LINES),
            ("join/_late/order.gz", 1, utc_timestamp(30), ORDER_LINES),
            (
                "join/order.old.txt",
                1,
                utc_timestamp(4),
                ["P4\tfrom a file that is no order file\t1"],
            ),
        ),
        "product_feeds": _multi_file_line_rows(
            (
                "join/q.txt",
                1,
                utc_timestamp(3),
                ["P1\ta", "P1\ta", "", "P1\tb", "P1\ta", "\tno pid"],
            ),
            (
                "join/q r",
                1,
                utc_timestamp(20),
                ["P1\tlate but older", "P2\tnull", "P3\t\tx", "P3\t"],
            ),
            (
                "join/z/.hidden/_pd.txt",
                1,
                utc_timestamp(21),
                ["P4\tfrom a hidden name"],
            ),
            (
                "join/q!r",
                1,
                utc_timestamp(21),
                ["P2\trenamed", "077\tb", "0077\ta", None],
            ),
        ),
        "small_files": [
            {
                "file_path": path,
                "modified_at": utc_timestamp(9) + dt.timedelta(microseconds=999_999),
                "file_bytes": content,
            }
            for path, content in (SMALL_FILES | FILE_FORMAT_EDGE_CASES).items()
        ],
        "file_listing": [
            *_file_listing_rows("/returns", 1, ..., 1),
            *_file_listing_rows("/odd/unknown size", None, None, 0) * 2,
            *_file_listing_rows("/odd/limit", ..., 20 * MIB - 1, 20 * MIB),
            *_file_listing_rows("/odd/under", 5, None, 20 * MIB - 1),
            *_file_listing_rows("no slash", ..., ..., 1),
        ],
        "documents": [
            {"doc_id": -doc_number, "text": text}
            for doc_number, text in enumerate(
                ["a\r\nb\ra a\n\n", "\n", "", " ", "a\u2028", None], 1
            )
        ],
        "product_lines": [],
    }


def copy_with_edge_case_rows(source_dir: Path, target_dir: Path) -> str:
    """Copy the tables with the edge-case rows prepended and return the target directory."""
    for name, rows in _edge_case_tables().items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        combined = pa.concat_tables([pa.Table.from_pylist(rows, table.schema), table])
        pq.write_table(combined, target_dir / f"{name}.parquet")
    return str(target_dir)
