"""Readers, writers, declared schemas and the shared work folder."""

from tabsight.sources.tables import SCHEMAS, read_table
from tabsight.sources.workspace import ensure_checkpoint_dir, new_run_dir, work_root
from tabsight.sources.files import load_table, read_csv, save_table, write_csv

__all__ = [
    "SCHEMAS",
    "read_table",
    "ensure_checkpoint_dir",
    "new_run_dir",
    "work_root",
    "read_csv",
    "write_csv",
    "save_table",
    "load_table",
]
