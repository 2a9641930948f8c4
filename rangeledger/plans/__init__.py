"""Batch jobs for the returns desk.

Each job is a function that takes ``(spark, data_dir)``. Jobs that write also take ``output_dir``. The other
public functions in each module are composable DataFrame transformations.
"""
