"""Column-level helpers and small numeric routines."""

from tabsight.functions.hashing import seeded_hash, seeded_unit
from tabsight.functions.scalars import (
    capwords,
    date_parts,
    extract_number,
    finite,
    parse_mdy,
    parse_money,
    row_sum,
    safe_log,
    season_flag,
    split_json_list,
    to_flag,
    to_number,
)

__all__ = [
    "seeded_hash",
    "seeded_unit",
    "capwords",
    "date_parts",
    "extract_number",
    "finite",
    "parse_mdy",
    "parse_money",
    "row_sum",
    "safe_log",
    "season_flag",
    "split_json_list",
    "to_flag",
    "to_number",
]
