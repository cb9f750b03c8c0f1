"""Tests for column expressions and scales against manually computed values."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreatlas.functions.colors import ramp_color
from scoreatlas.functions.labels import (
    build_city_popup,
    lat_label,
    lon_label,
    build_state_popup,
)
from scoreatlas.functions.numbers import format_decimal, round_score
from scoreatlas.functions.parsing import flag, equals_number, number
from scoreatlas.operators.scales import apply_color_scale, generate_nice_breaks
from tests.support.awkward import EDGE_CASE_NUMBERS


def evaluate(spark, expression, data_type, values):
    return [
        row[0]
        for row in spark.createDataFrame(
            [(value,) for value in values], f"v {data_type}"
        )
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    ("function", "kind", "cases"),
    [
        (
            flag,
            "string",
            {
                "1": True,
                " Yes\t": True,
                "T": True,
                "0": False,
                "nO ": False,
                "0.0": None,
                "": None,
                None: None,
            },
        ),
        (
            round_score,
            "double",
            {
                712.25: 712.2,
                512.35: 512.4,
                0.25 + 5e-10: 0.2,
                0.25 + 5e-9: 0.3,
                -0.35: -0.4,
                1e308: 1e308,
            },
        ),
        (
            lon_label,
            "double",
            {-50.0: "50° O", 10.0: "10° E", -0.0: "0°", -47.5: "47.5° O", None: None},
        ),
        (lat_label, "string", {"-20": "20° S", "5": "5° N", "0": "0°", "norte": None}),
        (
            ramp_color,
            "double",
            {
                0.0: "#FCFDBF",
                0.1: "#FDCE96",
                0.5: "#B53975",
                0.6: "#8C2981",
                1.0: "#000004",
                None: "#808080",
            },
        ),
        (
            lambda column: format_decimal(F.col(column)),
            "double",
            {
                560.0: "560",
                712.2: "712.2",
                12345678.5: "12345678.5",
                2e-7: "0.0000002",
            },
        ),
    ],
)
def test_column_functions_return_expected_values(spark, function, kind, cases):
    assert evaluate(spark, function("v"), kind, cases) == list(cases.values())


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(st.text("0111..eE+- \tdfxp,Nn", max_size=6), min_size=100, max_size=200)
)
def test_number_parses_only_finite_decimals(spark, texts):
    texts = [*texts, *EDGE_CASE_NUMBERS]
    values = [
        (
            float(text)
            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip())
            else math.nan
        )
        for text in texts
    ]
    actual = evaluate(
        spark,
        F.struct(number("v"), F.coalesce(equals_number("v", 1), F.lit(False))),
        "string",
        texts,
    )
    assert actual == [
        (value if math.isfinite(value) else None, value == 1) for value in values
    ]


def test_popups_escape_html_and_show_nulls_as_na(spark):
    rows = [("A &amp; <B>", "AA", 560.0, 1200), ("Sem dados", None, None, None)]
    df = spark.createDataFrame(
        rows, "nome string, sg_uf string, nota_med double, head_count bigint"
    )
    (city_popup, _), (_, state_popup) = df.select(
        build_city_popup(), build_state_popup()
    ).collect()
    assert city_popup == (
        "<strong>Cidade: </strong>A &amp;amp; &lt;B&gt;<br><strong>Estado: </strong>AA"
        "<br><strong>Média das notas: </strong>560<br><strong>nº de provas analisadas: </strong>1200"
    )
    assert state_popup == (
        "<strong>Estado: </strong>Sem dados"
        "<br><strong>Média das notas: </strong>NA<br><strong>nº de provas analisadas: </strong>NA"
    )


def test_generates_nice_breaks(spark):
    cases = {
        (320.0, 712.2): [400, 500, 600, 700],
        (500.1, 501.1): [500.2, 500.4, 500.6, 500.8, 501],
        (0.1, 0.6): [0.1, 0.2, 0.3, 0.4, 0.5, 0.6],
        (-25.0, 25.1): [-20, 0, 20],
        (-2500.0, 2500.0): [-2000, -1000, 0, 1000, 2000],
        (0.0, 3e30): [0, 1e30, 2e30, 3e30],
        (512.3, 512.3): [512.3],
    }
    actual = {}
    for row in generate_nice_breaks(
        spark.createDataFrame([*cases, (None, None)], "a double, b double"), "a", "b"
    ).collect():
        actual.setdefault((row.a, row.b), []).append(row.break_value)
    assert actual == cases


def test_constant_values_map_to_the_color_scale_midpoint(spark):
    colored_df = apply_color_scale(
        spark.createDataFrame([(5.0,), (None,)], "v double"),
        "v",
        anchors=["#000000", "#FFFFFF"],
    )
    assert colored_df.select("scaled", "fill").collect() == [
        (0.5, "#808080"),
        (None, "#808080"),
    ]
