::VARCHAR::DECIMAL(38, 20) /* a half is judged by the decimal digits, not by the binary value */
