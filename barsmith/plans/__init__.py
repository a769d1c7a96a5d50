"""Jobs: each takes a session and the folder holding the landed tables.

A job reads the tables it needs, runs the operators and returns a DataFrame;
jobs with sinks write below the shared folder (``spark.checkpoint.dir``) and
return what they wrote, read back.
"""
