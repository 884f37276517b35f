deleted IS TRUE DESC, name DESC NULLS LAST, age DESC NULLS LAST, email DESC NULLS LAST,
registration_date DESC NULLS LAST
