"""Fault injection: fail a job at a chosen write to simulate losing the cluster."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path

import pytest

from reviewlake.sources import tables


@contextmanager
def write_fails(path_part: str):
    """Fail any write to a path containing ``path_part`` and assert that the block raises.

    The failed write leaves behind a synthetic, truncated Parquet file that cannot be read.
    """
    original_write = tables._write

    def write_or_fail(df, path, *options):
        if path_part in path:
            Path(path).mkdir(parents=True)
            Path(path, "part-00000.parquet").write_bytes(b"PAR1 and no more")
            raise OSError("storage went away")
        original_write(df, path, *options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tables, "_write", write_or_fail)
        with pytest.raises(Exception, match="storage went away") as exc_info:
            yield exc_info
