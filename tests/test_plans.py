"""Tests for physical plans and partitioning, which determine how jobs scale on a large cluster."""

import re

import pytest

from tests.building import (
    MIDNIGHT_SECONDS,
    country_sheet,
    feed,
    make_df,
    to_datetime,
    make_report,
    collect_sorted,
)
from wakeline.analytics import movement
from wakeline.operators import trajectories
from wakeline.operators.cleaning import (
    clean_reports,
    get_removed_reports,
    get_valid_reports,
)
from wakeline.operators.distribution import TASK_ROWS_SETTING, with_bloom_filter_match
from wakeline.operators.fixes import (
    extract_fixes,
    with_adjacent_fixes,
    with_nearby_fixes,
)
from wakeline.operators.messages import build_messages
from wakeline.operators.sequences import with_sequential_ids, with_running_total
from wakeline.plans.loading import import_tables
from wakeline.queries.catalog import discover_queries
from wakeline.schema import RELATIONAL_SCHEMAS
from wakeline.storage import tables


@pytest.fixture
def final_plan(spark, sample, capsys):
    def get_final_plan(name):
        result = discover_queries()[name](spark, sample)
        result.toArrow()
        result.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    spark.conf.set("spark.sql.maxMetadataStringLength", 2_000)
    yield get_final_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def hundred_rows_a_task(spark):
    spark.conf.set(TASK_ROWS_SETTING, 100)
    yield
    spark.conf.unset(TASK_ROWS_SETTING)


@pytest.fixture
def a_kilobyte_a_task(spark):
    settings = ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")
    for name in settings:
        spark.conf.set(f"spark.sql.adaptive.{name}", "1k")
    yield
    for name in settings:
        spark.conf.unset(f"spark.sql.adaptive.{name}")


def count_rows_by_partition(df):
    return (
        df.selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
        .task.value_counts()
    )


def test_predicate_pushdown_and_column_pruning(final_plan):
    plan = final_plan("daily_distance")
    assert "LessThanOrEqual(latitude,90.0)" in plan
    scanned_columns = re.findall(
        r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1]
    )
    assert set(scanned_columns) == {
        "seq",
        "batch_id",
        "report_time",
        "mmsi",
        "latitude",
        "longitude",
    }
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_ids_do_not_depend_on_partitioning(spark, uncoalesced):
    df = spark.range(500, numPartitions=7).selectExpr(
        "nullif(id * 37 % 500, 0) AS name"
    )
    numbered_df = with_sequential_ids(df, "id", ["name"], above=9)
    assert collect_sorted(numbered_df) == [
        (name or None, name + 10) for name in range(500)
    ]


def test_messages_are_shuffled_once(spark, store, capsys):
    lookups = (store.read(table) for table in (tables.MOBILE_TYPE, tables.NAV_STATUS))
    build_messages(
        get_valid_reports(feed(spark, [make_report(1, 0)])), *lookups
    ).explain()
    shuffle_keys = re.findall(r"- Exchange \w+\((\w+)", capsys.readouterr().out)
    assert sorted(shuffle_keys) == ["name", "name", "report_time"]


def test_single_vessel_does_not_cause_partition_skew(spark, store, uncoalesced):
    reports = feed(
        spark,
        (make_report(1, hour * 3_600, nav_status=str(hour)) for hour in range(2_400)),
    )
    fixes = extract_fixes(reports)
    points = trajectories.extract_track_points(clean_reports(reports))
    plan = trajectories.plan_extension(points, store.read(tables.TRAJECTORY_END))
    for result in (
        with_adjacent_fixes(fixes, previous=["m"]),
        with_nearby_fixes(fixes, previous=["m"]),
        with_running_total(fixes, "place", ["mmsi"], ["m"], "m DIV 86400"),
        movement.nav_status_periods(fixes),
        trajectories.build_planned_vertices(points, plan),
    ):
        partition_ids = (
            result.selectExpr("*", "spark_partition_id() AS task").toPandas().task
        )
        assert len(partition_ids) >= 2_400
        assert partition_ids.value_counts(normalize=True).max() < 0.3


def test_quarantine_shuffle_excludes_clean_reports(
    spark, no_automatic_broadcast, capsys
):
    valid_reports = [make_report(1, second) for second in range(2_000)]
    removed_df = get_removed_reports(
        feed(spark, [*valid_reports, *valid_reports[:50], make_report(None, 0)])
    )
    actual = sorted((row.seq, row.reason, row.kept_seq) for row in removed_df.collect())
    duplicates = [(2_000 + seq, "duplicate", seq) for seq in range(1, 51)]
    assert actual == [*duplicates, (2_051, "no_mmsi", None)]
    removed_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) < 200


def test_saturated_bloom_filter_has_no_false_negatives(spark, nothing_is_small):
    flagged_df = with_bloom_filter_match(
        spark.range(1_000), spark.range(0, 1_000, 50), ["id"]
    )
    assert collect_sorted(flagged_df.where("id % 50 = 0")) == [
        (key, True) for key in range(0, 1_000, 50)
    ]
    assert flagged_df.count() == 1_000


@pytest.mark.parametrize("count", [400, 1_600])
def test_partition_size_stays_bounded_as_message_count_grows(
    spark, store, hundred_rows_a_task, count
):
    valid_reports = [make_report(1, second) for second in range(count)]
    lookups = (store.read(table) for table in (tables.MOBILE_TYPE, tables.NAV_STATUS))
    partition_sizes = count_rows_by_partition(
        build_messages(
            get_valid_reports(feed(spark, valid_reports + valid_reports[::10])),
            *lookups,
        )
    )
    assert partition_sizes.sum() == count
    assert partition_sizes.max() < 150


@pytest.mark.parametrize("arrival", ["seq", "struct(batch_id, seq)"])
def test_report_deduplication_uses_bounded_partitions(
    spark, hundred_rows_a_task, capsys, arrival
):
    valid_reports = [make_report(1, second) for second in range(1_600)]
    reports = feed(spark, valid_reports + valid_reports[::10]).selectExpr(
        f"{arrival} AS seq", "* EXCEPT (seq)"
    )
    clean_df = clean_reports(reports)
    partition_sizes = count_rows_by_partition(clean_df)
    assert partition_sizes.sum() == 1_600
    assert partition_sizes.max() < 150
    clean_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("- Exchange ")
    assert "Aggregate" not in pre_shuffle_plan


def test_vertex_numbering_of_backlog_uses_bounded_partitions(
    spark, store, hundred_rows_a_task
):
    reports = (
        make_report(1, n * 1_800, longitude=n / 100, batch_id=n // 40)
        for n in range(1_600)
    )
    points = trajectories.extract_track_points(get_valid_reports(feed(spark, reports)))
    plan = trajectories.plan_extension(points, store.read(tables.TRAJECTORY_END))
    vertices = trajectories.build_planned_vertices(points, plan)
    expected_vertices = [(n + 1, MIDNIGHT_SECONDS + n * 1_800) for n in range(1_600)]
    assert collect_sorted(vertices, "vertex_no", "m") == [(0, None), *expected_vertices]
    assert count_rows_by_partition(vertices).max() < 150


def test_single_partition_import_is_written_by_multiple_tasks(
    spark, store, a_kilobyte_a_task
):
    times = [MIDNIGHT_SECONDS + n * 900 for n in range(1_600)]
    rows_by_table = {
        "ais_message": [
            {"vessel_mmsi": 1, "report_time": to_datetime(m)} for m in times * 2
        ],
        "vessel_trajectory": [
            (1, [{"x": 12.0, "y": 55.0, "m": float(m)} for m in times])
        ],
    }
    source_dfs = {
        name: make_df(spark, rows, RELATIONAL_SCHEMAS[name])
        for name, rows in rows_by_table.items()
    }
    import_tables(store, {name: df.coalesce(1) for name, df in source_dfs.items()})
    messages = store.read(tables.MESSAGE)
    vertices = store.read(tables.TRAJECTORY)
    assert collect_sorted(messages, "report_time") == [
        (to_datetime(m),) for m in sorted(times * 2)
    ]
    assert collect_sorted(vertices, "vertex_no", "m") == [
        (0, None),
        *enumerate(times, 1),
    ]
    for df in (messages, vertices):
        writer_task_ids = df.selectExpr(
            "regexp_extract(input_file_name(), 'part-([0-9]+)')"
        ).toPandas()
        assert writer_task_ids.value_counts(normalize=True).max() < 0.3
