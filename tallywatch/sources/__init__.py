"""Readers and writers. Paths are Hadoop URIs, so local directories, HDFS and object stores are all supported."""
