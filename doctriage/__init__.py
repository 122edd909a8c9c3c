"""Identify paper forms among the PDFs of crawled websites.

The package is layered from the bottom up:

* ``functions``: column expressions over text, URLs, HTML and delimited records.
* ``sources``: schemas, readers, versioned output tables and the model store.
* ``operators``: DataFrame transformations.
* ``jobs`` and ``streaming``: pipelines that chain operators and write output tables.
* ``plans``: named queries over a directory of input tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few executor-side Python functions with their tasks, so the package only needs to
# be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
