"""locusforge: quality control and statistical fine-mapping of GWAS summary statistics on Spark.

The library turns harmonised summary statistics, a lead-variant list and a genotype panel (or a
precomputed LD store) into per-locus QC tables, posterior inclusion probabilities and credible
sets, for every study and locus in one Spark job.

Subpackages:
    sources    readers and writers for the tables and text formats the workflow exchanges
    functions  column expressions (variant keys, chi-square tails, DENTIST-S statistics)
    operators  DataFrame -> DataFrame steps (ingest, range joins, LD, QC, credible sets, fits)
    plans      whole jobs over a data folder, each (spark, data_dir) -> DataFrame
    streaming  incremental upsert of late summary-statistics deliveries
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
