"""Input readers, feed conformers, table storage and file/JDBC I/O."""
