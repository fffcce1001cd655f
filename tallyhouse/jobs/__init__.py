"""End-to-end jobs that read an input directory and write a complete set of output tables.

Each job takes a SparkSession, ``input_dir`` and ``output_dir``, writes one run (see ``sources.outputs``)
and returns its main result. If ``output_dir`` is omitted, the run is written to the scratch directory.
"""
