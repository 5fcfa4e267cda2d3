"""DuckDB SQL equivalents of this package's parsing rules, used by the reference queries in tests."""


def decimal_sql(text: str, limit: str = "1.7976931348623157e308") -> str:
    """Return SQL that parses an optionally padded decimal string with magnitude at most ``limit``."""
    pattern = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
    cast_sql = f"try_cast(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND abs({cast_sql}) <= {limit} THEN {cast_sql} END"


def truncated_int_sql(text: str) -> str:
    """Return SQL that parses a decimal string and truncates it to a 32-bit integer."""
    return f"try_cast(trunc({decimal_sql(text)}) AS INTEGER)"


def exact_integer_sql(text: str, data_type: str) -> str:
    """Return SQL that parses optionally signed digits as ``data_type``, yielding null on overflow."""
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS {data_type}) END"


def time_sql(text: str) -> str:
    """Return SQL that parses a year-first timestamp or a day-first date."""
    return rf"""CASE
        WHEN regexp_matches({text}, '0000') THEN NULL
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
            THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match({text}, '\d\d?-\d\d?-\d{{4}}') THEN try_strptime({text}, '%d-%m-%Y') END"""


def haversine_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return SQL that computes the haversine distance in kilometres."""
    return f"""CASE WHEN {lat_a} + {lon_a} + {lat_b} + {lon_b} IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)))) END"""
