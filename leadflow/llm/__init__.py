"""Operators that prepare text corpora for training language models.

They cover mixing, repeat removal, near-duplicate search, chat formatting,
quality and toxicity filters, token counts, URL filters and packing.
``queries`` applies each one to a folder of Parquet tables. The rest of the
library does not use this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so executors need no
# copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
