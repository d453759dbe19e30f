"""Release freed memory in the driver processes to the operating system.

Model fitting and query compilation allocate native memory temporarily. The C allocator retains
freed memory, so without trimming it accumulates across stages towards the container's limit.
"""

from __future__ import annotations

import ctypes
import gc
import logging
import platform

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def release_freed_memory(spark: SparkSession) -> None:
    """Release unused memory from this process and its JVM, where the platform supports it."""
    # Unreachable DataFrames keep their plans and broadcasts alive in the JVM until Python's GC runs.
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
    try:
        log.debug("%s", _trim_jvm(spark))
    except Py4JError as error:
        log.debug("This JVM cannot trim its native heap: %s", error)


def _trim_jvm(spark: SparkSession) -> str:
    """Run the equivalent of ``jcmd System.trim_native_heap`` and return its output."""
    jvm = spark._jvm
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Py4J resolves methods on an object's concrete class, so look this one up on the interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    return invoke_method.invoke(mbean_server, arguments)
