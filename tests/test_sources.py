"""Sources, discovery and catalog jobs."""

from __future__ import annotations

import uuid

from millwright.plans import cleaning
from tests.conftest import data_root


def test_schema_mapping_picks_first_candidate(spark):
    got = {(r["entity"], r["target_field"]): (r["source_table"], r["source_column"])
           for r in cleaning.schema_mapping(spark, data_root("sf0.001")).collect()}
    assert len(got) == 17
    assert got[("machines", "machine_id")] == ("equipment", "machine_number")
    assert got[("machines", "name")] == ("equipment", "description")
    assert got[("operators", "operator_name")] == ("employees", "full_name")
    assert got[("operators", "op_number")] == ("employees", "operator_number")
    assert got[("jobs", "machine_id")] == ("joblog", "machine")
    assert got[("jobs", "start_time")] == ("joblog", "start_time")
