"""Path utilities built on the Hadoop FileSystem API, to support any URI that Spark can read."""

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession


def _paths_to_df(spark: SparkSession, paths) -> DataFrame:
    """Convert a JVM path array to a DataFrame of ``path`` strings without copying it to Python."""
    jvm = spark._jvm
    string_encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
    # Py4J requires an actual Object[] for parameters declared as Object[].
    object_array = spark.sparkContext._gateway.new_array(
        jvm.java.lang.Object, len(paths)
    )
    jvm.java.lang.System.arraycopy(paths, 0, object_array, 0, len(paths))
    path_strings = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toStringArray(
        object_array
    )
    jvm.java.lang.System.arraycopy(path_strings, 0, object_array, 0, len(paths))
    dataset = spark._jsparkSession.createDataset(
        jvm.java.util.Arrays.asList(object_array), string_encoder
    )
    return DataFrame(dataset.toDF(), spark).toDF("path")


def input_files(df: DataFrame) -> DataFrame:
    """Return the URI of every input file of ``df``, including files that yield no rows."""
    return _paths_to_df(df.sparkSession, df._jdf.inputFiles())


class Folder:
    """A folder on any Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark._jvm
        self._spark = spark
        self._new_path = getattr(jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_text = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names of this folder or a subfolder, or ``[]`` if missing."""
        folder = self._new_path(self._root, subfolder)
        if not self._fs.exists(folder):
            return []
        # Fetch the listing as one "{path,path}" string to avoid three JVM calls per entry.
        listing = self._as_text(self._paths_of(self._fs.listStatus(folder)))
        return sorted(f",{listing[1:-1]}".split(f",{folder.toString()}/")[1:])

    def entries(self) -> DataFrame:
        """Return the ``path`` of every entry, including hidden ones. Scales to large folders."""
        if not self._fs.isDirectory(self._root):
            return self._spark.sql("SELECT '' AS path WHERE false")
        return _paths_to_df(
            self._spark, self._paths_of(self._fs.listStatus(self._root))
        )

    def exists(self) -> bool:
        return self._fs.exists(self._root)

    def create(self) -> None:
        self._fs.mkdirs(self._root)


class ManagedFolder(Folder):
    """A folder created by this process. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.create()

    def remove(self) -> None:
        self._fs.delete(self._root, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._root)


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``ValueError`` for equal or nested paths, since overwriting one would destroy both."""
    folders = [(path, Folder(spark, path).path.rstrip("/") + "/") for path in paths]
    for (parent, parent_uri), (child, child_uri) in permutations(folders, 2):
        if child_uri.startswith(parent_uri):
            raise ValueError(f"{child} must not be or lie in {parent}")
