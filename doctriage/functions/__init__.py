"""Column expressions. All run in the JVM, except for PDF stream decompression."""
