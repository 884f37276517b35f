'[+-]?[0-9]+'
