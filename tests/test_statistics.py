"""Test sketches against exact results, statistics on extreme values, and models on held-out data."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count_distinct,
    expr,
    lit,
    when,
)

from claimtally.models import anomalies, categories, forecast, peer_groups
from claimtally.operators import (
    claims,
    clipping,
    consolidation,
    profiling,
    registry,
    trends,
)
from claimtally.plans import analysis
from claimtally.plans.inputs import Inputs
from claimtally.plans.sql import build_statements
from claimtally.workspace import materialize
from tests import brute_force as slow
from tests.builders import make_ledger_line, with_row_ids, table, make_tax_id
from tests.compare import assert_rows, create_duckdb_connection, sorted_rows


def create_totals_df(spark, totals_by_company: dict[str, list]):
    """Build consolidated rows from each company's quarterly totals, starting at Q1 2023. None skips a quarter."""
    rows = [
        (name, name, index % 4 + 1, 2023 + index // 4, Decimal(str(total)))
        for name, totals in totals_by_company.items()
        for index, total in enumerate(totals)
        if total is not None
    ]
    schema = "CNPJ string, RazaoSocial string, Trimestre int, Ano int, ValorDespesas decimal(28,2)"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def long_ledger(spark):
    """Generate ledger lines whose cardinality exceeds the capacity of every sketch."""
    return spark.range(240_000).selectExpr(
        "int(2024 + id % 2) AS folder_year",
        "array('1T2024.zip', 'x_1T2024.zip', 'none.zip')[int(id % 3)] AS archive_name",
        "if(id % 50 = 0, NULL, concat(repeat('0', int(id % 4)), id % 100003)) AS reg_ans",
        "nullif(string(id % 7), '0') AS cd_conta",
        """CASE WHEN id % 11 = 0 THEN NULL WHEN id % 3 = 0 THEN 'third' WHEN id % 61 = 0 THEN 'one percent'
                WHEN id % 149 = 0 THEN 'too rare' ELSE string(id) END AS descricao""",
        "cast(9e15BD + xxhash64(id) % 1000000 * 0.01 AS decimal(18,2)) AS ValorDespesas",
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(long_ledger):
    actual = profiling.estimate_expense_quantiles(long_ledger).collect()
    exact = (
        claims.with_period(long_ledger)
        .groupBy("Ano", "Trimestre")
        .agg(collect_list("ValorDespesas"))
        .collect()
    )
    amounts = {(year, quarter): sorted(values) for year, quarter, values in exact}
    assert len(actual) == len(amounts) == 3
    for year, quarter, n_lines, *estimates in actual:
        values = amounts[year, quarter]
        assert n_lines == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - 0.001 * n_lines
                <= quantile * n_lines
                <= max_rank + 0.001 * n_lines
            )


def test_approx_distinct_counts_are_within_tolerance(long_ledger):
    exact_df = (
        claims.with_registration_key(long_ledger)
        .rollup("folder_year", "archive_name")
        .agg(
            F.count("*"),
            count_distinct("reg_ans"),
            count_distinct("reg_ans", "cd_conta"),
        )
    )
    actual = profiling.estimate_distinct_filers(long_ledger).collect()
    assert Counter(row.breakdown for row in actual) == {
        "archive": 6,
        "year": 2,
        "all": 1,
    }
    for estimate, expected in zip(
        sorted_rows([row[1:] for row in actual]), sorted_rows(exact_df), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.03)


def test_finds_frequent_descriptions_in_long_tailed_data(long_ledger):
    exact_counts = Counter(
        map(tuple, long_ledger.select("folder_year", "descricao").dropna().collect())
    )
    actual = profiling.frequent_descriptions(long_ledger).collect()
    assert {row[:2] for row in actual} == {
        (year, text) for year in (2024, 2025) for text in ("third", "one percent")
    }
    for year, text, estimate, n_year in actual:
        assert n_year == sum(
            count for key, count in exact_counts.items() if key[0] == year
        )
        assert abs(estimate - exact_counts[year, text]) <= 0.001 * n_year


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_sketches_are_exact_on_small_inputs(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    conn = create_duckdb_connection(input_dir)
    frequent_sql = """SELECT folder_year, descricao, count(*) AS n, sum(n) OVER (PARTITION BY folder_year) AS n_year
                  FROM ledger_lines WHERE descricao IS NOT NULL GROUP BY 1, 2 QUALIFY n >= 0.0075 * n_year"""
    assert_rows(
        analysis.frequent_descriptions(spark, input_dir),
        conn.execute(frequent_sql).fetchall(),
    )
    quantile_exprs = ", ".join(
        f"list_sort(list(ValorDespesas))[ceil(count(*) * {q})::INT]"
        for q in (0.5, 0.9, 0.99)
    )
    quantiles_sql = f"""SELECT Ano, Trimestre, count(*), {quantile_exprs} FROM ({build_statements()["claims_lines"]})
                    WHERE ValorDespesas IS NOT NULL GROUP BY 1, 2"""
    assert_rows(
        analysis.approx_expense_quantiles(spark, input_dir),
        conn.execute(quantiles_sql).fetchall(),
    )


@pytest.mark.parametrize(
    ("job", "figure"),
    [
        (analysis.forecast_quarterly_expenses, "predicted"),
        (analysis.infer_missing_category, "confidence"),
        (analysis.company_peer_groups, "peer_group"),
        (analysis.filing_anomaly_scores, "score"),
    ],
)
def test_models_return_finite_values_on_edge_case_rows(spark, awkward_dir, job, figure):
    values = [row[figure] for row in job(spark, awkward_dir).collect()]
    assert values and all(map(math.isfinite, values))


def test_volatility_and_trend_preserve_precision_on_large_totals(spark):
    large_total = 10**24
    totals_df = create_totals_df(
        spark,
        {
            "flat": [large_total] * 3,
            "line": [
                f"{large_total}.01",
                f"{large_total}.04",
                None,
                None,
                f"{large_total}.13",
            ],
            "steep": [large_total * step for step in range(1, 41)],
            "swing": [large_total + 300, large_total + 500, large_total - 100],
            "tie": ["0.00", "0.00", "0.05"],
            "two": [1, 2],
        },
    )
    deviations = dict(
        consolidation.compute_volatility(totals_df).drop("CNPJ").collect()
    )
    assert (deviations["flat"], deviations["swing"]) == (0.0, 305.51)
    expected = [
        ("flat", 3, 0, 0.0),
        ("line", 3, Decimal("0.03"), 0.0),
        ("steep", 40, large_total, 0.0),
        ("swing", 3, -200, 326.6),
        ("tie", 3, Decimal("0.02"), 0.02),
    ]
    assert_rows(trends.fit_linear_trend(totals_df).drop("CNPJ"), expected)


def test_sigma_clipping_iterates_until_convergence(spark):
    rng = random.Random(5)
    series = {
        "heavy tails": [
            round(1000 * math.exp(rng.gauss(0, 1) ** 3 / 4), 2) + 1 for _ in range(900)
        ],
        "equal but one": [5] * 30 + [6],
        "single": [7, 0, -3],
    }

    def sigma_clip(values, n_passes=0):
        logs = [math.log(value) for value in values]
        mean = statistics.fmean(logs)
        threshold = 3 * statistics.stdev(logs) if len(set(values)) > 1 else math.inf
        inliers = [
            value for value, log in zip(values, logs) if abs(log - mean) <= threshold
        ]
        summary = (len(values), n_passes, min(values), max(values), math.exp(mean))
        return summary if inliers == values else sigma_clip(inliers, n_passes + 1)

    positive = {
        name: [Decimal(f"{value:.2f}") for value in values if value > 0]
        for name, values in series.items()
    }
    expected = [
        (name, len(values), *sigma_clip(values)) for name, values in positive.items()
    ]
    assert expected[0][3] > 10
    assert_rows(
        clipping.compute_sigma_clipped_ranges(
            create_totals_df(spark, series), ["CNPJ"]
        ),
        expected,
    )


def test_forecast_beats_naive_baseline_without_target_leakage(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    totals_df = materialize(inputs.totals)
    rows = forecast.backtest(totals_df, inputs.companies).collect()

    history = slow.group_by(
        totals_df.where("Trimestre <= 4").orderBy("Ano", "Trimestre").collect(),
        lambda row: row[:2],
    )
    target = max((series[-1].Ano, series[-1].Trimestre) for series in history.values())
    eligible = {
        key: s
        for key, s in history.items()
        if len(s) > 4 and (s[-1].Ano, s[-1].Trimestre) == target
    }
    expected = [
        (*key, *target, series[-1].ValorDespesas, series[-2].ValorDespesas)
        for key, series in eligible.items()
    ]
    assert_rows([row[:-1] for row in rows], expected)

    def median_absolute_error(column):
        return statistics.median(
            abs(float(row[column]) - float(row.actual)) for row in rows
        )

    assert median_absolute_error("predicted") < 0.8 * median_absolute_error("baseline")
    masked_df = totals_df.withColumn(
        "ValorDespesas", expr(f"if((Ano, Trimestre) = {target}, -1, ValorDespesas)")
    )
    rerun_rows = forecast.backtest(masked_df, inputs.companies).collect()
    assert {row[:2]: row.predicted for row in rerun_rows} == {
        row[:2]: row.predicted for row in rows
    }


def test_category_model_beats_majority_baseline_without_label_leakage(spark, data_dir):
    rows = analysis.infer_missing_category(spark, data_dir).collect()
    test_rows = [row for row in rows if row.subset == "test"]
    majority_count = Counter(row.Modalidade for row in test_rows).most_common(1)[0][1]
    assert sum(
        row.predicted == row.Modalidade for row in test_rows
    ) >= majority_count + 0.3 * len(test_rows)
    assert all(row.predicted and 0 <= row.confidence <= 1 for row in rows)

    inputs = Inputs(spark, data_dir)
    is_held_out = col("registry_row") % 5 == 0
    masked_label = when(is_held_out, concat(lit("not "), "Modalidade")).otherwise(
        col("Modalidade")
    )
    companies_df = registry.first_rows(inputs.companies).withColumn(
        "Modalidade", masked_label
    )
    rerun_df = categories.propose(
        companies_df, claims.get_undated_claims(inputs.lines), is_held_out
    )
    assert_rows(
        rerun_df.select("CNPJ", "subset", "predicted"),
        [(row.CNPJ, row.subset, row.predicted) for row in rows],
    )


@pytest.mark.parametrize(
    ("label", "answer"), [(None, (None, None)), ("Coop", ("Coop", 1.0))]
)
def test_category_model_handles_zero_or_one_labeled_row(spark, label, answer):
    rows = with_row_ids([("1", "1", "A", label, "SP"), (None, "2", None, None, None)])
    companies_df = registry.first_rows(
        registry.companies(table(spark, "company_registry", rows))
    )
    predictions_df = categories.propose(
        companies_df,
        claims.get_undated_claims(table(spark, "ledger_lines", [])),
        lit(False),
    )
    assert {row[-2:] for row in predictions_df.collect()} == {answer}


def test_category_model_uses_single_occurrence_tokens_in_large_vocabulary(spark):
    common_df = spark.range(2800).selectExpr(
        "string(id) AS CNPJ",
        "array_join(transform(sequence(0, 49), n -> 'W' || (id div 2 * 50 + n)), ' ') AS RazaoSocial",
        "if(id % 2 = 0, 'Coop', 'Dental') AS Modalidade",
    )
    rare_rows = [
        ("a", "MOLAR", "Dental"),
        ("b", "UNION", "Coop"),
        ("c", "Molar", None),
        ("d", "Union", None),
    ]
    companies_df = common_df.union(
        spark.createDataFrame(rare_rows, common_df.schema.toNullable())
    )
    claims_df = claims.get_undated_claims(table(spark, "ledger_lines", []))
    predictions_df = categories.propose(
        companies_df.selectExpr("*", "CNPJ AS RegistroANS", "'SP' AS UF"),
        claims_df,
        lit(False),
    )
    assert_rows(
        predictions_df.select("CNPJ", "predicted", "confidence"),
        [("c", "Dental", 6 / 7), ("d", "Coop", 6 / 7)],
    )


def test_peer_groups_have_low_variance_and_are_numbered_by_company_size(
    spark, data_dir
):
    companies = analysis.company_peer_groups(spark, data_dir).toPandas()
    features = companies[["log_size", "log_swing"]]
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(companies.peer_group).transform("mean")
    assert (
        np.square(residuals.to_numpy()).sum()
        <= 0.4 * np.square(scaled.to_numpy()).sum()
    )
    assert companies.groupby(
        "peer_group"
    ).log_size.mean().sort_values().index.tolist() == [0, 1, 2, 3, 4]


def test_peer_groups_handle_fewer_companies_than_clusters(spark):
    totals_df = create_totals_df(
        spark, {"a": [1, 1, 0, 1, 1], "b": [1] * 4, "short": [5, 5, 5, -5]}
    )
    assert_rows(
        peer_groups.assign_peer_groups(totals_df).drop("CNPJ"),
        [("a", 0.0, 0.0, 0), ("b", 0.0, 0.0, 0)],
    )


def test_injected_anomalies_rank_first_and_are_distinguished_from_growth(spark):
    rng = random.Random(6)
    injectors = {
        (1, 6): lambda amounts: [amounts[0] * 20, amounts[1]],
        (2, 5): lambda amounts: [amounts[0], None],
        (3, 7): lambda amounts: amounts * 2,
        (4, 3): lambda amounts: [0.0, 0.0],
    }
    lines = [make_ledger_line("99", "5")]
    for company in range(1, 41):
        for quarter in range(12):
            level = 100 * company * (1.0, 1.4, 1.2, 0.7)[quarter % 4]
            level *= {5: 1.2**quarter, 6: 4 if quarter >= 6 else 1}.get(company, 1)
            amounts = injectors.get((company, quarter), list)(
                [level * rng.uniform(0.96, 1.04) for _ in range(2)]
            )
            archive_name = f"{quarter % 4 + 1}T{2023 + quarter // 4}.zip"
            lines += [
                make_ledger_line(
                    str(company),
                    "n/d" if amount is None else f"{amount:.2f}",
                    archive_name,
                )
                for amount in amounts
            ]
    registry_rows = with_row_ids(
        (str(company), make_tax_id(company), str(company), "m", "SP")
        for company in [*range(1, 41), 99]
    )
    scores_df = anomalies.score_filings(
        table(spark, "ledger_lines", with_row_ids(lines)),
        registry.companies(table(spark, "company_registry", registry_rows)),
    )

    ranked = sorted(scores_df.collect(), key=lambda row: row.review_rank)
    assert [row.review_rank for row in ranked] == list(range(1, 482))
    verdicts = {
        (int(row.RazaoSocial), (row.Ano - 2023) * 4 + row.Trimestre - 1): row.verdict
        for row in ranked
    }
    assert set(list(verdicts)[:4]) == set(injectors)
    assert {
        key: verdict for key, verdict in verdicts.items() if verdict != "normal"
    } == {
        (1, 6): "unexplained_spike",
        (2, 5): "likely_error",
        (3, 7): "likely_error",
        (4, 3): "unexplained_drop",
        (6, 6): "lasting_change",
        (99, 8): "no_history",
    }
