"""User-defined aggregate functions (UDAFs) callable from SQL.

A Python UDAF processes each whole group in a single task and produces no row for empty input.
JVM UDAFs have neither limitation, so the four aggregation steps are written as Java statements,
rendered into a class, compiled with Spark's bundled Janino compiler, and registered as a Java UDAF.
"""

from __future__ import annotations

import hashlib
import io
import zipfile
from dataclasses import dataclass
from string import Template
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Maps each supported SQL type to its Java type and Row getter.
_JAVA_TYPES = {
    "boolean": ("boolean", "getBoolean"),
    "int": ("int", "getInt"),
    "bigint": ("long", "getLong"),
    "double": ("double", "getDouble"),
    "string": ("String", "getString"),
}

_JAVA_CLASS_TEMPLATE = Template("""
import org.apache.spark.sql.Row;
import org.apache.spark.sql.expressions.*;
import org.apache.spark.sql.types.*;

public class $name extends UserDefinedAggregateFunction {
  private final StructType arguments = StructType.fromDDL("$arguments");
  private final StructType state = StructType.fromDDL("$state");
  private final DataType returns = DataType.fromDDL("$returns");

  public StructType inputSchema() { return this.arguments; }
  public StructType bufferSchema() { return this.state; }
  public DataType dataType() { return this.returns; }
  public boolean deterministic() { return true; }

  public void initialize(MutableAggregationBuffer _state) { $declare $start $save }
  public void update(MutableAggregationBuffer _state, Row _row) { $load_row $load $update $save }
  public void merge(MutableAggregationBuffer _state, Row _other) { $load_other $load $merge $save }
  public Object evaluate(Row _state) { $load $finish }
}
""")

_registered_classes: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()


@dataclass(frozen=True)
class Aggregate:
    """A UDAF defined by its initialize, update, merge and evaluate steps.

    ``arguments`` and ``state`` are DDL schemas whose fields become Java variables in the steps.
    ``start`` initializes the state, ``update`` adds one row, ``merge`` adds a partial result whose
    variables are prefixed with ``other_``, and ``finish`` returns the result, even for empty input.
    Rows with a null argument are skipped; with ``skips_nulls=False``, string arguments may be null.
    """

    arguments: str
    state: str
    returns: str
    start: str
    update: str
    merge: str
    finish: str
    skips_nulls: bool = True

    def register(self, spark: SparkSession, name: str) -> None:
        """Register the UDAF in this session; raise ValueError if a step fails to compile."""
        class_name = f"Aggregate_{hashlib.sha256(repr(self).encode()).hexdigest()[:16]}"
        session_classes = _registered_classes.setdefault(spark, set())
        if class_name not in session_classes:
            jar = _compile_jar(spark, self._source(class_name))
            spark._jsparkSession.addArtifact(bytearray(jar), f"{class_name}.jar")
            session_classes.add(class_name)
        spark.udf.registerJavaUDAF(name, class_name)

    def _source(self, class_name: str) -> str:
        arguments = _parse_java_variables(self.arguments)
        state = _parse_java_variables(self.state)

        def render_loads(variables: list[tuple], row: str, prefix: str = "") -> str:
            return "".join(
                f"{java_type} {prefix}{name} = {row}.{getter}({index}); "
                for index, name, java_type, getter in variables
            )

        null_checks = "".join(
            f"if (_row.isNullAt({index})) return; " for index, *_ in arguments
        )
        return _JAVA_CLASS_TEMPLATE.substitute(
            vars(self),
            name=class_name,
            declare="".join(f"{java_type} {name}; " for _, name, java_type, _ in state),
            load=render_loads(state, "_state"),
            load_other=render_loads(state, "_other", "other_"),
            load_row=(null_checks if self.skips_nulls else "")
            + render_loads(arguments, "_row"),
            save="".join(
                f"_state.update({index}, {name}); " for index, name, *_ in state
            ),
        )


def _parse_java_variables(ddl: str) -> list[tuple[int, str, str, str]]:
    variables = []
    for index, field in enumerate(StructType.fromDDL(ddl)):
        if (sql_type := field.dataType.simpleString()) not in _JAVA_TYPES:
            raise ValueError(
                f"{field.name} must have one of the types {', '.join(_JAVA_TYPES)}"
            )
        variables.append((index, field.name, *_JAVA_TYPES[sql_type]))
    return variables


def _compile_jar(spark: SparkSession, source: str) -> bytes:
    """Compile Java source to a JAR without timestamps, as its bytes must match across sessions."""
    compiler = getattr(spark._jvm, "org.codehaus.janino.SimpleCompiler")()
    try:
        compiler.cook(source)
    except Py4JJavaError as error:
        reason = error.java_exception.getMessage()
        raise ValueError(f"the aggregate does not compile: {reason}") from None
    jar = io.BytesIO()
    with zipfile.ZipFile(jar, "w") as archive:
        for name, bytecode in compiler.getBytecodes().items():
            archive.writestr(zipfile.ZipInfo(f"{name}.class"), bytes(bytecode))
    return jar.getvalue()
