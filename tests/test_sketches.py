from pyspark.sql.functions import col, concat, format_string, lit

from sunledger.operators import sketches
from sunledger.queries import records, reports
from sunledger.queries.common_sql import LIVE_DAYS, day
from tests.tables import parametrize_jobs, open_duckdb


@parametrize_jobs(reports.approx_efficiency_quantiles)
def test_approx_quantiles_are_within_rank_error(result, data_dir):
    groups = open_duckdb(data_dir).sql(
        f"""SELECT country_sid, month(gen_date), list(efficiency_kwh_per_kw::DOUBLE)
        FROM {LIVE_DAYS} JOIN solar_systems USING (sid) WHERE efficiency_kwh_per_kw IS NOT NULL GROUP BY ALL"""
    )
    groups = {(country, month): values for country, month, values in groups.fetchall()}
    assert result.count() == len(groups)
    for row in result.collect():
        values = groups[row.country_sid, row.gen_month]
        assert row.value_count == len(values)
        for name, probability in sketches.QUANTILES.items():
            assert row[name] in values
            assert sum(value < row[name] for value in values) <= (
                probability + 0.01
            ) * len(values)
            assert sum(value <= row[name] for value in values) >= (
                probability - 0.01
            ) * len(values)


@parametrize_jobs(records.approx_scrape_coverage)
def test_approx_coverage_is_within_tolerance_of_exact_counts(result, data_dir):
    exact = open_duckdb(data_dir).sql(
        f"""SELECT coalesce(label, 'all'), count(*), count(DISTINCT sid), count(DISTINCT (sid, day))
        FROM (SELECT sid, {day("date_text")} AS day, strftime(day, '%Y-%m') AS label FROM scraped_days)
        WHERE sid IS NOT NULL AND day IS NOT NULL GROUP BY ROLLUP (label)"""
    )
    for actual, expected in zip(
        sorted(result.collect()), sorted(exact.fetchall()), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(actual[2:], expected[2:])
        )


def test_estimates_above_sketch_size_ignore_duplicates_and_date_formatting(spark):
    scraped_df = spark.range(150_000).select(
        (col("id") % 50_000).alias("sid"),
        format_string("1/%d/22", col("id") % 3 + 1).alias("date_text"),
    )
    zero_padded_df = scraped_df.withColumn("date_text", concat(lit("0"), "date_text"))
    baseline, with_duplicates = (
        sorted(sketches.scrape_coverage(df).drop("row_count").collect())
        for df in (scraped_df, scraped_df.union(zero_padded_df).repartition(3))
    )
    assert baseline == with_duplicates
    assert (
        abs(baseline[-1].system_count - 50_000) < 2_500
        and abs(baseline[-1].system_days - 150_000) < 7_500
    )
