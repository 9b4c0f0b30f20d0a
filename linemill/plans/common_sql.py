"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

TAB = "chr(9)"
SPACE = "' '"


def fields(line: str, separator: str) -> str:
    """Return SQL that splits ``line`` on ``separator`` and drops trailing empty fields."""
    trimmed = f"rtrim({line}, {separator})"
    return (
        f"CASE WHEN {line} <> '' AND {trimmed} = '' THEN [] "
        f"ELSE string_split({trimmed}, {separator}) END"
    )


def try_cast_integer(expr: str, data_type: str, pattern: str = "[+-]?[0-9]+") -> str:
    """Return SQL that casts ``expr``, or yields NULL unless it fully matches ``pattern`` and fits."""
    is_match = f"regexp_full_match({expr}, '{pattern}')"
    return f"CASE WHEN {is_match} THEN try_cast({expr} AS {data_type}) END"


def ascii_lower(expr: str) -> str:
    """Return SQL that lowercases only the ASCII letters in ``expr``."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def to_utc(expr: str) -> str:
    """Return SQL that converts ``expr`` to a naive UTC timestamp in any session time zone."""
    return f"make_timestamp(epoch_us({expr}))"


FOLDER = "regexp_replace(file_path, '/?[^/]*$', '')"
FILE_NAME = "regexp_extract(file_path, '[^/]*$')"
IS_HIDDEN = "regexp_matches(file_path, '(^|/)[_.]')"
