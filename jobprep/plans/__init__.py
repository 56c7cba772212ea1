"""Jobs over a folder of Parquet tables.

Every job is a function ``(spark, tables_dir) -> DataFrame`` that reads the tables
it needs, composes operators and returns the result lazily.  Jobs that save tables
write them under the session's shared output folder (see ``jobprep.context``).
Where a job's result can be stated in plain SQL, the SQL sits beside it as a
module constant named for what it computes; the tests compare the two.
"""
