"""Publishing: readers see whole releases only, whatever stops in between."""

from __future__ import annotations

import os

import pytest
from salestar.plans import queries
from salestar.plans.star_job import IncompleteLoad, star_build
from salestar.sources import releases
from salestar.sources.tables import replace_table


def test_a_release_switches_all_tables_and_old_folders_go(spark, tmp_path):
    warehouse = str(tmp_path)
    assert releases.released(spark, warehouse) == {}
    for value in (1, 2, 3):
        folder = releases.new_folder(warehouse)
        tables = {name: [replace_table(spark.range(value), folder, name)] for name in ("a", "b")}
        if value < 3:  # the third never comes out
            releases.release(spark, warehouse, tables, load=f"load {value}")
        assert {name: df.count() for name, df in releases.read_released(spark, warehouse, ["a", "b"]).items()} == dict.fromkeys("ab", min(value, 2))
    assert releases.is_loaded(spark, warehouse, "load 1") and not releases.is_loaded(spark, warehouse, "load 3")
    other = os.path.join(warehouse, "tables-of-another-process")
    os.mkdir(other)
    releases.remove_superseded(spark, warehouse)
    assert len([name for name in os.listdir(warehouse) if name.startswith("tables-")]) == 2 and os.path.isdir(other)
    assert releases.read_released(spark, warehouse, ["a"])["a"].count() == 2


def test_a_wrong_record_count_stops_the_build_before_it_writes(spark, sf0001, tmp_path):
    with pytest.raises(IncompleteLoad):
        star_build(queries.raw_records(spark, sf0001), str(tmp_path), expected_rows=1)
    assert os.listdir(tmp_path) == []
