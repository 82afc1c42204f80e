"""Row-wise and aggregate column expressions. All are lazily evaluated and run in the JVM."""
