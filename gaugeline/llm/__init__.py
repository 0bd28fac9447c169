"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions, and each module documents any additional ones:

- An operator reads its declared input columns and passes through those listed in `carry`. It ignores
  all others, regardless of name. An output column replaces a passthrough column with the same name.
- Null text is treated as an empty string, and nulls in passthrough columns are preserved.
- Each input row produces one output row, so duplicates are preserved and empty input produces
  empty output.
- Texts are never truncated. Offsets are zero-based, end-exclusive and measured in code points.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
