"""vidpulse: Spark jobs that predict audience response to videos.

The package turns raw video snapshots, scraped comment and metadata shards,
a sentiment lexicon and labelled language samples into model-ready tables,
profiles them, splits and trains regression and classification models on
Spark MLlib or on distributed Gram aggregates, explains and audits the models
and scores submitted links in bulk or as a stream.

Layout:

* ``sources``   -- reading and writing tables and CSV shards, resumable sinks.
* ``functions`` -- column expressions (ids, times, numbers, text, features).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- the named jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Serialise this package's functions and classes by value in Python
    tasks (``mapInPandas`` bodies and the helpers they call), so executors do
    not need the package installed or on their path."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    register = getattr(cloudpickle, "register_pickle_by_value", None)
    if register is not None:
        register(sys.modules[__name__])


_ship_code_with_tasks()
