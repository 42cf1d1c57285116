"""SQL expressions for parsing ISO 8601 and Unix epoch-second strings into timestamps."""

from scoreloom.functions.sql import Sql, case_when, matches, null_if_empty

_EPOCH_PATTERN = r"^\d+(\.\d+)?\z"
_HOUR_AND_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_ISO_PATTERN = rf"^\d{{4}}-\d\d-\d\d([T ]{_HOUR_AND_MINUTE}:[0-5]\d(\.\d+)?(Z|[+-]{_HOUR_AND_MINUTE})?)?\z"

# Inclusive bounds of the supported range (years 1 to 9999), in epoch microseconds.
_EARLIEST_MICROS = -62_135_596_800_000_000
_LATEST_MICROS = 253_402_300_799_999_999


def _epoch_micros(text: Sql) -> Sql:
    seconds = f"split_part({text}, '.', 1)"
    fraction = f"split_part({text}, '.', 2)"
    return f"try_cast(concat({seconds}, rpad({fraction}, 6, '0')) AS bigint)"


def _iso_micros(text: Sql) -> Sql:
    def parse_as_utc(local_time: Sql) -> Sql:
        return f"unix_micros(try_cast(concat({local_time}, 'Z') AS timestamp))"

    sign = f"substr({text}, -6, 1)"
    minutes = f"(int(substr({text}, -5, 2)) * 60 + int(substr({text}, -2)))"
    offset = f"IF({sign} = '-', -60000000L, 60000000L) * {minutes}"
    return case_when(
        [
            (f"length({text}) = 10", parse_as_utc(f"concat({text}, 'T00:00:00')")),
            (
                f"{sign} IN ('+', '-')",
                f"{parse_as_utc(f'left({text}, length({text}) - 6)')} - {offset}",
            ),
        ],
        otherwise=parse_as_utc(f"btrim({text}, 'Z')"),
    )


def instant(text: Sql) -> Sql:
    """Parse a string as a timestamp, independent of the session time zone; null if invalid.

    Numeric strings are always epoch seconds, so '2026' is not parsed as a year. ISO strings
    without an offset are treated as UTC.
    """
    text = f"trim({text})"
    micros = case_when(
        [
            (matches(text, _EPOCH_PATTERN), _epoch_micros(text)),
            (matches(text, _ISO_PATTERN), _iso_micros(text)),
        ]
    )
    below_min = _EARLIEST_MICROS - 1
    above_max = _LATEST_MICROS + 1
    clamped = f"least(greatest({micros}, {below_min}), {above_max})"
    return f"timestamp_micros(nullif(nullif({clamped}, {below_min}), {above_max}))"


def run_time(result_timestamp: Sql, record_timestamp: Sql) -> Sql:
    """Parse the result's timestamp, falling back to the record's if it is null or empty."""
    return instant(f"coalesce({null_if_empty(result_timestamp)}, {record_timestamp})")


def to_utc_date(timestamp: Sql) -> Sql:
    """Return the UTC date of a timestamp, independent of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
