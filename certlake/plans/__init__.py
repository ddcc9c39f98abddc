"""End-to-end jobs.

Each job comes in two layers: a ``DataFrame -> DataFrame`` function that
holds the logic, and a job function ``(spark, source_dir) -> DataFrame``
that reads the named register tables from ``source_dir``, runs the logic,
writes any stage table the job owns, and returns the result lazily (or the
stored table, when it wrote one).

Modules: ``imports`` (typing and landing the registers), ``cleaning``
(newest located row per property, text canonicalisation), ``publication``
(GB tables), ``classification`` (property type and tenure across registers,
GIS export), ``columns`` (single cleaning and publication steps as
reviewable maps, key and vocabulary checks), ``analytics`` (property-level
reports), ``upsert`` (batch merges), ``buildings`` (linkage through building
references), ``imputation`` (construction age model) and ``streams`` (the
streaming jobs run over a folder of tables).
"""
