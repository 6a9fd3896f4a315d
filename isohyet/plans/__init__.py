"""Predefined reports over a directory of tables, each a function of ``(spark, tables_dir)``.

A report supplies the input tables and default parameters for an operator or job. Reports that
write data use a new directory under ``spark.checkpoint.dir``; call the job directly to choose the
output path. ``sql/`` holds reference SQL for the exact reports, which the tests compare against.
"""

# Filter values for reports scoped to a single country, year or territory owner.
STUDY_COUNTRY = "NZ"
STUDY_YEAR = 2017
TERRITORY_OWNER = "United States"
