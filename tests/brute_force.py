"""Pure Python reference implementations of the parsing rules, used to verify the Spark versions."""

import re
from codecs import BOM_UTF8
from collections import defaultdict


def fields(line: str, separator: str) -> list[str]:
    parts = line.split(separator)
    while line and parts and not parts[-1]:
        parts.pop()
    return parts


def parse_integer(text: str, bits: int = 64) -> int | None:
    if re.fullmatch(r"[+-]?[0-9]+", text) and -(2 ** (bits - 1)) <= int(text) < 2 ** (
        bits - 1
    ):
        return int(text)
    return None


def decode_lines(content: bytes) -> list[str]:
    return [
        line.decode(errors="replace")
        for line in content.removeprefix(BOM_UTF8).splitlines()
    ]


def filter_hidden_files(files: list[dict]) -> list[dict]:
    return [
        f
        for f in files
        if not any(name[0] in "_." for name in f["file_path"].split("/"))
    ]


def parse_flow_records(rows: list[dict]) -> list[dict]:
    records = []
    for row in rows:
        parts = fields(row["line"] or "", "\t")
        byte_counts = [parse_integer(part) for part in parts[-3:-1]]
        if len(parts) >= 3 and None not in byte_counts:
            bucket = {"136": 0, "137": 1, "138": 2, "139": 3}.get(parts[1][:3], 4)
            flows = {
                "up": byte_counts[0],
                "down": byte_counts[1],
                "flow": sum(byte_counts),
            }
            records.append({**row, **flows, "phone": parts[1], "bucket": bucket})
    return records


def parse_order_records(rows: list[dict]) -> list[dict]:
    split_rows = ((row, fields(row["line"] or "", "\t")) for row in rows)
    return [
        {**row, "id": parts[0], "pid": parts[1]}
        for row, parts in split_rows
        if len(parts) >= 3 and parse_integer(parts[2], 32) is not None
    ]


def build_baskets(orders: list[dict]) -> dict[str, set[str]]:
    baskets = defaultdict(set)
    for order in orders:
        if order["id"] and order["pid"]:
            baskets[order["id"]].add(order["pid"])
    return baskets


def group_by_key(pairs) -> dict:
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups
