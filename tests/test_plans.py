"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from scoreatlas.exam import ANALYSIS_COLUMNS
from scoreatlas.jobs.inputs import read_archive_records
from scoreatlas.operators.columns import select_typed_columns
from scoreatlas.operators.profiles import filter_cohort
from scoreatlas.operators.quality import with_validation_failures
from scoreatlas.plans import files, geometry, profiles, quality, rankings
from scoreatlas.plans.common import landed_folder, load_score_maps
from scoreatlas.sources.tables import read_table
from tests.support.awkward import awkward_tables
from tests.support.builders import write_tables
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), **awkward_tables())


@pytest.fixture
def explain(spark, tables, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def capture_plan(query, mode="simple"):
        query(session, tables).explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query", [profiles.city_profile, profiles.level_profiles, rankings.top_regions]
)
def test_profiles_use_a_single_scan_pruned_to_analysis_columns(explain, query):
    plan = explain(query)
    (scan,) = [line for line in plan.splitlines() if "microdata.parquet" in line]
    assert set(re.findall(r"(\w+):string", scan.split("ReadSchema")[1])) == set(
        ANALYSIS_COLUMNS
    )
    assert "partial_count" in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        profiles.city_profile,
        quality.cast_loss_audit,
        files.read_delimited,
        lambda spark, tables: select_typed_columns(
            read_table(spark, tables, "microdata")
        ),
    ],
)
def test_codegen_methods_stay_under_the_jit_size_limit(explain, query):
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain(query, "codegen"))))
        < 8000
    )


def test_delimited_lines_are_never_shuffled_or_joined(explain):
    downstream_plan = explain(files.read_delimited).split("MapInArrow")[0]
    assert "Exchange" not in downstream_plan
    assert "Join" not in downstream_plan


def test_filters_do_not_duplicate_line_parsing(explain):
    def read_cohort(spark, tables):
        return filter_cohort(files.read_delimited(spark, tables))

    assert explain(read_cohort).count("split(line") == 1


def test_boundaries_are_simplified_once_per_tolerance(explain):
    assert explain(geometry.simplify_boundaries).count("ArrowEvalPython") == 2


def test_unscored_cities_are_filtered_before_simplification(explain):
    plan = explain(
        lambda spark, tables: load_score_maps(spark, tables, 0.01).styled_cities()
    )
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Join" not in plan.split("ArrowEvalPython")[0]
    )


def test_archive_records_plan_scans_extracted_files_once(explain, tmp_path):
    def read_records(spark, tables):
        return read_archive_records(
            spark,
            landed_folder(spark, tables, "zip_archives"),
            str(tmp_path / "report"),
        )

    assert explain(read_records).count("MapInArrow") == 1


def test_school_ranking_applies_window_group_limit_before_the_shuffle(explain):
    assert re.search(r"WindowGroupLimit .*Partial", explain(rankings.school_ranking))


def test_join_based_code_validation_matches_inline_validation(spark, tables):
    records_df, dictionary_df = (
        read_table(spark, tables, name) for name in ("microdata", "data_dictionary")
    )
    joined_df = with_validation_failures(records_df, dictionary_df, max_inline_codes=1)
    inline_df = with_validation_failures(records_df, dictionary_df)
    assert_same_rows(collect_rows(joined_df), collect_rows(inline_df))
