"""Release unused memory to the operating system, so a long-running session doesn't keep growing."""

import ctypes
import gc
import sys
from contextlib import suppress

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _release_python_memory() -> None:
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def _release_jvm_memory(spark: SparkSession) -> None:
    """Run the equivalent of the ``jcmd`` commands GC.run and System.trim_native_heap."""
    jvm = spark._jvm
    # Spark cleans up the broadcasts and shuffles of finished jobs only after garbage collection finds them unused.
    jvm.System.gc()
    command = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    command[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    command[1] = "systemTrimNativeHeap"
    # Py4J can access this method only on the public interface, not on the implementing class.
    invoke = next(
        m
        for m in jvm.Class.forName("javax.management.MBeanServer").getMethods()
        if m.getName() == "invoke"
    )
    # The command is unavailable on older JVMs and on platforms other than Linux.
    with suppress(Py4JJavaError):
        invoke.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), command
        )


def release_memory(spark: SparkSession) -> None:
    """Release unused memory from this process and the driver JVM. Results and cached data are unaffected.

    Allocators retain freed pages, so every fitted model, parsed tokenizer and compiled plan would otherwise
    keep counting against the container's memory limit. This pauses the JVM, so call it between long steps.
    """
    _release_python_memory()
    _release_jvm_memory(spark)
