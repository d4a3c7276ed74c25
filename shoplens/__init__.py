"""shoplens: personalised product search with explanations, as Spark jobs.

Retrieve products by embedding similarity, personalise them with a
non-negative matrix-factorisation model, tag and label the best results,
pick winners and render plain-language explanations that a language model
may reword. Every stage is a DataFrame operator over whole tables of
requests, products and reviews.
"""

__version__ = "0.1.0"


def _ship_code_by_value() -> None:
    """Let Python workers run this package's UDFs without having it installed.

    Functions of the package are pickled with their code instead of by module
    reference, so executors need only NumPy, pandas and PyArrow.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_by_value()
