"""Column expressions for dates, money, bands, ratios and text. All of them run inside the JVM."""
