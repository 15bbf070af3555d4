"""Training, scoring and diagnostics for linear and tree models."""

from pyspark import cloudpickle

from scorewatch.models import forest, partition, pooling, solver

# Pickle these modules by value with task closures, so executors do not need the package installed.
for _module in (forest, partition, pooling, solver):
    cloudpickle.register_pickle_by_value(_module)
