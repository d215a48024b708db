"""Results do not depend on how the input is split or how many shuffle partitions run."""

from deedline.operators import cleaning, dimensions, history, marts
from deedline.sources import read_table, scan_feed_rows

from tests.conftest import data_dir
from tests.support import assert_same_multiset, rows_of


def _outputs(spark, raw, input_parts: int, shuffle_parts: int) -> dict[str, list[tuple]]:
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_parts))
    try:
        clean = cleaning.clean_rows(scan_feed_rows(raw.repartition(input_parts)), keep=["fetch_day"])
        bridge, properties = dimensions.bridge(clean), dimensions.property_dim(clean)
        return {
            "clean": rows_of(clean),
            "history": rows_of(history.build_history(clean)),
            "property_dim": rows_of(properties),
            "fact": rows_of(dimensions.fact_table(clean)),
            "bridge": rows_of(bridge),
            "profile": rows_of(marts.agent_profile(bridge, properties)),
        }
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_results_do_not_depend_on_partitioning(spark):
    raw = read_table(spark, data_dir("sf0.01"), "sale_records")
    one = _outputs(spark, raw, input_parts=1, shuffle_parts=3)
    many = _outputs(spark, raw, input_parts=13, shuffle_parts=17)
    for name in one:
        assert one[name], name
        assert_same_multiset(one[name], many[name])
