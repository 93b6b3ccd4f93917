"""scholarflow: PySpark jobs for the data work of a scientific literature review.

Raw bibliographic dumps become clean works tables; keyword corpora,
reports, embeddings, searches, maps and full-text work lists are built from
them as Spark DataFrame jobs. `scholarflow.jobs.JOBS` lists the jobs that
run over a table folder; `python -m scholarflow` runs them.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run inside Spark tasks (encoders, NumPy scoring) are shipped
# by value, so Python workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
