"""The column expressions of this package in DuckDB SQL.

Each package's `sql` module states its queries a second time, plainly and with no regard for scale,
and the tests compare the two. Money is decimal here, so they also prove the rounding.
"""


def parse_number(column: str) -> str:
    """The text as a decimal if it is a finite number, else null."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return (
        f"(CASE WHEN regexp_full_match({column}, '{pattern}') "
        f"THEN TRY_CAST(TRY_CAST({column} AS DOUBLE) AS DECIMAL(30, 8)) END)"
    )


def parse_timestamp(column: str) -> str:
    """The text as a timestamp if printing that gives the same text again, else null."""
    parsed = f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"(CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {column} AND year({parsed}) > 0 "
        f"THEN {parsed} END)"
    )


def round_money(amount: str) -> str:
    """A decimal amount as a double with two decimals."""
    return f"CAST(round({amount}, 2) AS DOUBLE)"


def money_sum(column: str) -> str:
    """The exact total of a column of doubles."""
    return round_money(f"sum(CAST({column} AS DECIMAL(30, 8)))")


def rounded_mean(column: str, digits: int) -> str:
    """The mean of a column, rounded as a decimal."""
    return f"CAST(round(CAST(avg({column}) AS DECIMAL(18, 12)), {digits}) AS DOUBLE)"


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> str:
    """The haversine distance on a sphere with a radius of 6371 km."""
    return f"""(2 * 6371 * asin(sqrt(
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
            * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)
    )))"""
