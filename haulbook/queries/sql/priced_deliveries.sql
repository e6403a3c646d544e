-- uses: scoped_pay
SELECT * FROM scoped_pay WHERE scope = 'lifetime'
