"""`RandomForest` as a Spark SQL Java UDF, for jobs that fit thousands of forests.

It produces the same predictions several times faster, because a single loop replaces NumPy's many
passes over a node's rows. `Forest.java` is compiled by Janino, which ships with Spark, so nothing
has to be built or installed, and Spark distributes the classes to the executors.
"""

import tempfile
from functools import cache
from importlib.resources import files
from math import ceil, isqrt
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickerlake.models.forest import BATCH_VALUES, RandomForest

_UDF_NAME = "tickerlake_forest"
_REGISTRATION_LOCK = Lock()


def forest_predictions(
    spark: SparkSession, forest: RandomForest, labels: Column, features: list[Column]
) -> Column:
    """Fit the forest on the leading labeled rows and return an array of predictions for the rest.

    The labels and each feature are arrays of doubles. The result is null if the labels are too
    large to sum without overflow.
    """
    if forest.trees < 1:
        raise ValueError("a forest needs at least one tree")
    with _REGISTRATION_LOCK:
        if not spark.catalog.functionExists(_UDF_NAME):
            _register_udf(spark)
    max_features = isqrt(len(features)) if forest.sample_features else len(features)
    int_params = (forest.trees, ceil(forest.min_split), max_features, BATCH_VALUES)
    rng_state = np.random.PCG64(forest.seed).state["state"]
    state_words = np.array(
        [*divmod(rng_state["state"], 2**64), *divmod(rng_state["inc"], 2**64)],
        np.uint64,
    )
    rng_struct = F.struct(
        *(F.lit(word).cast("long") for word in state_words.view(np.int64).tolist())
    )
    settings = F.struct(*(F.lit(param).cast("int") for param in int_params), rng_struct)
    return F.call_function(_UDF_NAME, settings, F.struct(labels, *features))


def _register_udf(spark: SparkSession) -> None:
    jar_path, java_udf = _compile_udf(spark.sparkContext)
    spark.sql(f"ADD JAR '{jar_path.as_uri()}'")
    # `registerJavaFunction` needs generic type parameters, which Janino omits from compiled classes.
    data_types = spark.sparkContext._jvm.org.apache.spark.sql.types.DataTypes
    return_type = data_types.createArrayType(data_types.DoubleType)
    spark._jsparkSession.udf().register(_UDF_NAME, java_udf, return_type)


@cache
def _compile_udf(context: SparkContext) -> tuple[Path, JavaObject]:
    """Compile the UDF and return its JAR path and an instance.

    The JAR is kept on disk for executors that start later.
    """
    compiler = context._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(files("tickerlake.models").joinpath("Forest.java").read_text())
    jar_path = Path(tempfile.mkdtemp(prefix="tickerlake-"), "tickerlake-forest.jar")
    with ZipFile(jar_path, "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(f"{class_name.replace('.', '/')}.class", bytecode)
    return (
        jar_path,
        compiler.getClassLoader().loadClass("tickerlake.Forest$Predict").newInstance(),
    )
