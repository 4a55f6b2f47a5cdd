"""ecoshelf: Spark jobs for a label-free drink catalog and a recycling-reward service.

The package is organised by role:

* ``functions``  -- ``Column -> Column`` expressions (title cleaning, tokens, geo maths, grades, payloads).
* ``operators``  -- ``DataFrame -> DataFrame`` transforms (catalog, points, places, search, activity).
* ``sources``    -- readers and writers (tables, CSV listings, stored pages, places, activity lines).
* ``plans``      -- end-to-end batch jobs taking ``(spark, tables_dir)``.
* ``streaming``  -- Structured Streaming jobs with checkpoints and idempotent sinks.
"""

__version__ = "0.1.0"
