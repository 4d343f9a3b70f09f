"""Column expressions for text, dates, money and customers. All of them run inside the JVM."""
