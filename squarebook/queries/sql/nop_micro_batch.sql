-- uses: computed_nop
SELECT * FROM computed_nop
