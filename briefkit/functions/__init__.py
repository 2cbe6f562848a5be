"""Column-level functions: JVM-side expressions and the mail-decoding UDFs."""
