-- uses: checked_readings
SELECT * FROM checked_readings WHERE is_valid
