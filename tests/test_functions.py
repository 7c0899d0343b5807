"""Test column expressions on values that can be checked by hand."""

import csv
import io
import random
from datetime import date

from pyspark.sql.functions import array, col

from rxweave.functions import display, fields, names, runs
from rxweave.functions.herbal import FEATURES
from tests.helpers import create_df


def evaluate(spark, column_fn, cases: dict) -> dict:
    input_df = create_df(spark, [(text,) for text in cases], "text STRING")
    return dict(input_df.select("text", column_fn(col("text"))).collect())


def test_cleaning_removes_ascii_spaces_only(spark):
    cases = {" a b  ": "ab", "a　b\t": "a　b\t", "  ": "", None: None}
    assert evaluate(spark, names.without_spaces, cases) == cases


def test_translations_are_trimmed_and_hyphenated(spark):
    cases = {" a  b\t": "a--b", '"a b"': '"a-b"', "\t ": "", None: ""}
    assert evaluate(spark, names.normalize_name, cases) == cases


def test_search_query_skips_empty_names(spark):
    names_df = create_df(
        spark, [("a", "", "c"), ("", "", "")], "x STRING, y STRING, z STRING"
    )
    actual = names_df.select(names.build_search_query("x", "y", "z")).collect()
    assert [row[0] for row in actual] == ['"a" OR "c"', ""]


def test_phrases_normalize_case_and_separators_but_preserve_accents(spark):
    cases = {" Mast–Cell\n2 ": "mast cell 2", "Β-Tō": "β tō", "--": "", None: ""}
    assert evaluate(spark, names.as_phrase, cases) == cases


def test_loose_fields_split_on_every_delimiter(spark):
    cases = {
        "1, a": ["1", "", "a"],
        ' 1   "a\tb" \t': ["1", '"a', 'b"'],
        "1,": ["1", ""],
        "": [""],
    }
    assert (
        evaluate(spark, lambda line: fields.split_loose_fields(line, 5), cases) == cases
    )


def test_quoted_fields_round_trip_through_csv_writer(spark):
    rng, cases = random.Random(1), {}
    for quoting in [csv.QUOTE_MINIMAL, csv.QUOTE_ALL] * 150:
        values = [
            "".join(rng.choices('a草 ,"\\', k=rng.randint(0, 4))) for _ in range(3)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
        cases[buffer.getvalue()] = values
    lines_df = create_df(spark, [(line,) for line in cases], "line STRING")
    split_df = lines_df.withColumn(
        "split", fields.split_quoted_fields(col("line"), ",")
    )
    values = array(*(fields.get_unquoted_field("split", index) for index in range(3)))
    assert (
        dict(split_df.filter("size(split) = 3").select("line", values).collect())
        == cases
    )


def test_lines_with_malformed_quotes_parse_to_null(spark):
    cases = dict.fromkeys(
        ['"open,b', 'a"b,c', '"a"b,c', ' "a",b', '"' + 'x""' * 50_000]
    )
    assert (
        evaluate(spark, lambda line: fields.split_quoted_fields(line, ","), cases)
        == cases
    )


def test_invalid_values_parse_to_null(spark):
    decimals = {"-0.50": -0.5, "7": 7.0} | dict.fromkeys(
        [".5", "1.", "1e3", "+1", "1\n", "NaN"]
    )
    ids = {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(["1" * 19, "-1", "１", ""])
    dates = {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(
        ["2021-02-29", "2021-1-1", "2021"]
    )
    assert evaluate(spark, fields.plain_decimal, decimals) == decimals
    assert evaluate(spark, fields.identifier, ids) == ids
    assert evaluate(spark, fields.iso_date, dates) == dates


def test_run_tags_use_decimal_threshold_values(spark):
    thresholds_df = create_df(
        spark, [(0.0075, 0.2), (0.0057, 0.29), (0.01005, 1.0)], "s DOUBLE, c DOUBLE"
    )
    tags = [
        row[0]
        for row in thresholds_df.select(runs.run_tag(col("s"), col("c"))).collect()
    ]
    assert tags == ["S0075p_C20p", "S0057p_C29p", "S0101p_C100p"]


def test_network_names_avoid_scientific_notation(spark):
    study_df = create_df(
        spark, [("C", None, 0.00001, 40.0)], "c STRING, t STRING, s DOUBLE, p DOUBLE"
    )
    metadata = study_df.withColumns(runs.network_metadata("c", "t", "s", "p")).first()
    assert metadata["name"] == "C_(Support=0.00001%, Confidence=40.0%)"
    assert metadata.tags == ["C"]
    assert metadata.description == f"<h1></h1><h2>{metadata['name']}</h2>"


def test_popups_list_active_features_then_mechanisms(spark):
    def encode_features(*active_features):
        return [float(feature in active_features) for feature in FEATURES]

    warm_features = encode_features(
        "qi_warmth", "flavor_pungency", "meridian_lung", "meridian_kidney"
    )
    drugs = [
        (warm_features, ["inflammation"]),
        ([-1.0] * 22, ["allergy", "oxidation"]),
        (None, []),
    ]
    nodes_df = create_df(
        spark, drugs, "features ARRAY<DOUBLE>, mechanisms ARRAY<STRING>"
    )
    popups = [
        row[0]
        for row in nodes_df.select(
            display.format_node_popup(*nodes_df.columns)
        ).collect()
    ]
    assert popups == [
        "  氣(溫) 味(辛) 經絡(肺,腎) 作用(inflammation)",
        "  作用(allergy,oxidation)",
        " ",
    ]


def test_communities_outside_palette_use_default_color(spark):
    cases = {"G0": "rgb(229,132,199)", "G20": "rgb(202,166,157)"}
    cases |= dict.fromkeys(["G21", "G00", None], "rgb(151,103,92)")
    assert evaluate(spark, display.community_color, cases) == cases
