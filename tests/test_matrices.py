"""Tests for reading stored matrices with bounded memory usage."""

import gzip
import time

import pyarrow as pa

from rxweave.sources.matrices import _compute_block_totals, _blocks


def test_large_part_file_is_decompressed_lazily(tmp_path):
    columns = ["tid", "two\nlines", *(f"drug{n}" for n in range(499))]
    with gzip.open(
        part_path := tmp_path / "part.txt.gz", "wt", compresslevel=1
    ) as file:
        file.write(",".join(f'"{name}"' for name in columns) + "\n")
        file.writelines(f"{tid}{',0,1' * 250}\n" for tid in range(150_000))
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    n_ones = 0
    for block in _blocks(part_path.as_uri()):
        time.sleep(0.02)
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        totals = _compute_block_totals(block)
        n_ones += totals["n_ones"].to_numpy()
        assert totals["item"].to_pylist() == columns[1:]
        assert totals["n_zeros"][0].as_py() < 20_000
    assert n_ones.tolist() == [0, 150_000] * 250
    assert peak_bytes < 64 << 20
