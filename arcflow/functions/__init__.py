"""Column-expression helpers: formatting of sizes and numbers, payload parsing, heap sizes."""
