"""chainlens: supply-chain analytics as Spark DataFrame jobs.

The package turns messy operational exports into one typed feed and computes
planning tables and KPIs from it (demand, inventory, procurement, logistics,
warehouse, production and finance).  Every operator is a function from
DataFrame to DataFrame built from Spark's own expressions, so Catalyst plans
and distributes the work; nothing is collected to the driver.

Layout:
  functions/  column expressions (parsing rules, safe ratios, periods)
  sources/    table readers, the clean feed, snapshots, sheets, workbooks
  operators/  the analytics, one module per business domain
  plans/      multi-operator jobs: KPI snapshot, packs, report bundle, batch run
  streaming/  Structured Streaming jobs over landing tables
"""

__version__ = "0.1.0"
