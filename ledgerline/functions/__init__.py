"""Column expressions shared by the operators: word splitting, lenient JSON
number reading, date keys, tokenizing and highlighting."""
