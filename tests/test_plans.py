"""Physical plans: scans read only the fields a report uses."""

import contextlib
import io
import re

from deedline import catalog
from deedline.operators.star import analyst_tables
from deedline.plans.core import core_tables

from tests.conftest import data_dir


def read_schemas(df) -> list[str]:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", out.getvalue())


def test_property_ids_read_town_and_address_only(spark):
    schemas = read_schemas(catalog.property_id_hash(spark, data_dir("sf0.001")))
    assert schemas == ["struct<town:string,address:string>"]


def test_reports_over_clean_rows_skip_unused_fields(spark):
    for report in [catalog.avg_ratio_by_town_month, catalog.median_sale_by_town_month]:
        schemas = read_schemas(report(spark, data_dir("sf0.001")))
        assert schemas
        for schema in schemas:
            assert "assessor_remarks" not in schema and "location" not in schema, schema


def test_empty_record_filter_stays_where_it_matters(spark):
    # Records with every field NULL are not key rejects: the scan drops them first.
    schemas = read_schemas(catalog.null_key_rejects(spark, data_dir("sf0.001")))
    assert any("location" in schema for schema in schemas)


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tables_of_records_that_lie_by_property_move_no_rows(spark):
    clean = catalog.clean(spark, data_dir("sf0.001")).repartition(4, "property_id").persist()
    assert clean.count()
    for name, table in core_tables(clean).items():
        plan = table._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
        assert ("Exchange" in plan) == (name == "agent_dim"), name
    clean.unpersist()


def test_analyst_tables_of_records_that_lie_by_property_move_no_rows(spark):
    clean = catalog.clean(spark, data_dir("sf0.001")).repartition(4, "property_id").persist()
    assert clean.count()
    for name, table in analyst_tables(clean).items():
        assert "Exchange" not in executed_plan(table).split("InMemoryRelation")[0], name
    clean.unpersist()
