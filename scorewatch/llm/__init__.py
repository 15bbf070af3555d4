"""Text preprocessing for language models: filtering, deduplication, tokenization and sharding."""

from pyspark import cloudpickle

from scorewatch.llm import kernels

# Serialize the kernels into task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(kernels)
