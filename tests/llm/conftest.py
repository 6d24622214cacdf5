"""The session and table folders shared with the other tests."""

from tests.conftest import small_dir, spark, tables_dir

__all__ = ["small_dir", "spark", "tables_dir"]
