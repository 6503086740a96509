"""daybook: Spark jobs for dated personal activity logs.

People log one row per day (mood rating, workout flag, hours outside,
weather) and export it as CSV files, spreadsheet worksheets or saved
page-database responses; some also export habit checklists and golf
launch-monitor sessions. daybook repairs and types those raw exports,
merges overlapping snapshots into one current log per person and day, and
computes the dashboard's numbers (weekly KPI cards, weekday totals, chart
series), edit replays, data-quality reports and longer-range analytics for
any number of people, as DataFrame plans that Spark runs at scale.

Layout:
    functions/  Column -> Column expressions (parsing, labels, formatting)
    sources/    raw table readers with explicit schemas, and table sinks
    operators/  DataFrame -> DataFrame building blocks
    plans/      named jobs of (spark, data_dir) -> DataFrame
    streaming/  Structured Streaming versions of the refresh jobs
"""

__version__ = "0.1.0"
