"""larkspur: classical machine learning and text processing as Spark jobs.

Feature engineering, text vectorising, linear and neural models, nearest
neighbours, kernel machines, trees and forests, clustering, PCA, model
selection, resampling statistics and diacritic restoration, all expressed as
DataFrame plans that partition, shuffle and aggregate on Spark.

Sub-packages:

* ``functions``  column expressions (hash randomness, vector algebra, text).
* ``sources``    loaders, validators, ingestion with quarantine, writers.
* ``operators``  reusable fit/transform building blocks.
* ``plans``      end-to-end jobs over the project's tables, one per query.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions with the tasks that use them.

    Python workers then need no installed copy of the package; clusters may
    still ship it with ``--py-files`` instead.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
