"""Job entry points. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that publish output also take ``out_dir`` and write each result to its own subdirectory (see
``vinculo.sources.outputs``). Without ``out_dir`` they write to a scratch directory that exists for
the lifetime of the application.
"""
