"""postsift: Spark jobs that turn collections of social-media posts into
labelled text corpora, account profiles and a text classifier.

Subpackages:

* ``sources``   readers and writers: Parquet tables, the quoted CSV release,
                the raw JSON archive, hour-bucketed outputs, text exports.
* ``functions`` scalar Column functions (text cleanup, month buckets,
                Unicode normalisation and case folding).
* ``operators`` filters, projections, aggregations, sampling, metrics and
                the feature encoder.
* ``plans``     end-to-end batch jobs.
* ``streaming`` Structured Streaming versions of the archive jobs and scoring.
"""

import sys

from pyspark import cloudpickle

# Python UDFs defined in this package (Unicode normalisation, the ONNX
# encoder) are pickled by value, so they travel with their tasks and Python
# workers need not be able to import the package themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
