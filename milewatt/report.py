"""Compute the results of the six study questions and render them as tables and sentences."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from string import Formatter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array_position, col, concat, lit, row_number, when

from milewatt.assumptions import STUDY, Assumptions
from milewatt.functions.text import fixed_point
from milewatt.operators import emissions, scenarios, travel
from milewatt.operators.joins import labelled_union
from milewatt.sources.tables import Tables
from milewatt.workspace import literal_table, materialize, run_concurrently

# Each question's template is rendered once per result row. A number after a colon gives the decimal places.
_SAVING_TEMPLATE = "The difference in CO2 emission (million metric tons) is {saving_mt:6} in {month}| a {saving_pct:2}% change"
SENTENCE_TEMPLATES = {
    "daily_distance_cdf": (
        "{fraction:6} ({persons}/{total_persons}) of persons travel less than {threshold_miles} miles a day"
    ),
    "mpg_by_trip_length": "<{threshold_miles} miles, {avg_mpg:6}",
    "transport_co2_share": (
        "Household vehicles in month: {month} attributes {share_pct:2}% of total transportation CO2 emission"
    ),
    "plugin_hybrid_scenario": _SAVING_TEMPLATE,
    "battery_ev_scenario": _SAVING_TEMPLATE,
    "generation_mix_scenario": _SAVING_TEMPLATE,
}
QUESTIONS = tuple(SENTENCE_TEMPLATES)

# The heading and closing separator for each range section of a scenario.
_RANGE_HEADINGS = {
    "plugin_hybrid_scenario": "Plug-in hybrids with {} mile electric range:",
    "battery_ev_scenario": "{} miles threshold :",
    "generation_mix_scenario": "{} miles threshold :",
}
_SEPARATOR_LINE = "-" * 29
_RANGES = {scenario.name: scenario.ranges for scenario in scenarios.STUDY_SCENARIOS}
_METRIC_COLUMNS = {
    "daily_distance_cdf": "fraction",
    "mpg_by_trip_length": "avg_mpg",
    "transport_co2_share": "share_pct",
}


def validate_questions(questions: Sequence[str]) -> None:
    """Raise ``ValueError`` unless ``questions`` is a non-empty subset of ``QUESTIONS``."""
    if not questions or set(questions) - set(QUESTIONS):
        raise ValueError(
            f"Choose one or more of {', '.join(QUESTIONS)}, not {questions!r}"
        )


def compute_results(
    tables: Tables | Mapping[str, DataFrame],
    questions: Sequence[str] = QUESTIONS,
    assumptions: Assumptions = STUDY,
) -> dict[str, DataFrame]:
    """Compute the result of each selected question. The four CO2 questions share one scan of the trips."""
    validate_questions(questions)
    results = compute_travel_results(tables, questions, assumptions)
    if set(questions) == results.keys():
        return results
    return results | compute_co2_results(
        compute_survey_totals(tables, assumptions), tables, questions, assumptions
    )


def compute_travel_results(
    survey: Tables | Mapping[str, DataFrame],
    questions: Sequence[str] = QUESTIONS,
    assumptions: Assumptions = STUDY,
) -> dict[str, DataFrame]:
    """Compute the results of the selected questions that don't depend on the energy series."""
    trips = survey["trips"]
    results = {}
    if "daily_distance_cdf" in questions:
        results["daily_distance_cdf"] = travel.daily_distance_cdf(trips)
    if "mpg_by_trip_length" in questions:
        results["mpg_by_trip_length"] = travel.mpg_by_trip_length(
            trips, survey["vehicles"], assumptions=assumptions
        )
    return results


def compute_survey_totals(
    survey: Tables | Mapping[str, DataFrame], assumptions: Assumptions = STUDY
) -> DataFrame:
    """Compute and materialize the survey aggregates for the CO2 questions, with one row per range and month."""
    trips, vehicles, households = (
        survey[name] for name in ("trips", "vehicles", "households")
    )
    return materialize(
        scenarios.national_range_totals(
            trips, vehicles, households, assumptions=assumptions
        )
    )


def compute_co2_results(
    totals: DataFrame,
    series: Tables | Mapping[str, DataFrame],
    questions: Sequence[str] = QUESTIONS,
    assumptions: Assumptions = STUDY,
) -> dict[str, DataFrame]:
    """Compute the selected CO2 results from the output of ``compute_survey_totals`` and the energy series."""
    results = {}
    if "transport_co2_share" in questions:
        baseline = totals.filter(col("range_miles") == scenarios.STUDY_RANGES[0])
        results["transport_co2_share"] = emissions.transport_co2_share(
            baseline, series["transport_co2"], assumptions
        )
    for scenario in scenarios.STUDY_SCENARIOS:
        if scenario.name in questions:
            savings = scenarios.compute_savings(
                totals,
                series["electric_co2"],
                series["generation"],
                [scenario],
                assumptions,
            )
            results[scenario.name] = savings.drop("scenario")
    return results


def _render_template(template: str) -> Column:
    parts = []
    for text, column, decimal_places, _ in Formatter().parse(template):
        parts.append(lit(text))
        if column:
            parts.append(
                fixed_point(col(column), int(decimal_places))
                if decimal_places
                else col(column).cast("string")
            )
    return concat(*parts)


def _union_results(
    results: Mapping[str, DataFrame], value_fn: Callable[[str], Column]
) -> DataFrame:
    def normalize_result(question: str, result: DataFrame) -> DataFrame:
        def column_or_zero(*names: str) -> Column:
            return next((col(name) for name in names if name in result.columns), lit(0))

        parameter = column_or_zero("threshold_miles", "range_miles").alias("parameter")
        return result.select(
            parameter, column_or_zero("month").alias("month"), value_fn(question)
        )

    return labelled_union(
        {
            question: normalize_result(question, result)
            for question, result in results.items()
        },
        "question",
    )


def render_sentences(results: Mapping[str, DataFrame]) -> DataFrame:
    """Render one ``line`` per result row, with its ``question``, ``parameter`` (threshold or range) and ``month``.

    ``parameter`` and ``month`` default to 0 when they don't apply to a question.
    """
    return _union_results(
        results,
        lambda question: _render_template(SENTENCE_TEMPLATES[question]).alias("line"),
    )


def extract_metrics(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return each result row's unrounded primary metric as ``figure``, with the same keys as ``render_sentences``."""
    return _union_results(
        results,
        lambda question: col(_METRIC_COLUMNS.get(question, "saving_mt")).alias(
            "figure"
        ),
    )


def _heading_rows(question: str) -> Iterator[dict]:
    """Yield a question's heading and separator rows. ``parameter`` and ``part`` sort them among its result rows."""
    yield {"question": question, "kind": "question", "line": question}
    for range_miles in _RANGES.get(question, ()):
        heading = _RANGE_HEADINGS[question].format(range_miles)
        yield {
            "question": question,
            "parameter": range_miles,
            "part": -1,
            "kind": "range",
            "line": heading,
        }
        yield {
            "question": question,
            "parameter": range_miles,
            "part": 1,
            "kind": "rule",
            "line": _SEPARATOR_LINE,
        }


def build_document(results: Mapping[str, DataFrame]) -> DataFrame:
    """Build a document of the rendered sentences in reading order, under question and range headings.

    Each line has its ``line_no``, ``question``, ``range_miles`` and ``kind``: 'question', 'range', 'result' or 'rule'.
    """
    spark = next(iter(results.values())).sparkSession
    headings = [heading for question in results for heading in _heading_rows(question)]
    headings_df = literal_table(
        spark,
        headings,
        "question string, parameter int, part int, kind string, line string",
    )
    sentences_df = render_sentences(results).withColumns(
        {"part": lit(0), "kind": lit("result")}
    )
    lines = headings_df.unionByName(sentences_df, allowMissingColumns=True)
    question_order = array_position(lit(list(QUESTIONS)), col("question"))
    # An unpartitioned window is safe: there is one line per threshold, or per range and month, at any survey size.
    line_window = Window.orderBy(question_order, "parameter", "part", "month")
    range_miles = when(col("question").isin(*_RANGES), col("parameter")).alias(
        "range_miles"
    )
    return lines.select(
        row_number().over(line_window).alias("line_no"),
        "question",
        range_miles,
        "kind",
        "line",
    )


def write_document(results: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Write the document as a Parquet table and as a single text file, and return its lines in order."""
    lines = build_document(results)
    lines.write.parquet(f"{output_dir}/document.parquet")
    stored_lines = lines.sparkSession.read.schema(lines.schema).parquet(
        f"{output_dir}/document.parquet"
    )
    sorted_lines = stored_lines.coalesce(1).sortWithinPartitions("line_no")
    sorted_lines.select("line").write.text(f"{output_dir}/document")
    return sorted_lines


def write_results(
    results: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each result to ``<question>.parquet`` and return DataFrames that read the written files."""
    spark = next(iter(results.values())).sparkSession

    def write_result(question: str) -> DataFrame:
        path = f"{output_dir}/{question}.parquet"
        results[question].write.parquet(path)
        return spark.read.schema(results[question].schema).parquet(path)

    return dict(
        zip(
            results,
            run_concurrently(
                spark, [partial(write_result, question) for question in results]
            ),
        )
    )


def write_sentences(results: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Write the rendered sentences to a single text file and return them in order."""
    # A single partition is safe: there is one line per threshold, or per range and month, at any survey size.
    report = (
        render_sentences(results)
        .coalesce(1)
        .sortWithinPartitions("question", "parameter", "month")
    )
    report.select("line").write.text(f"{output_dir}/sentences")
    return report
