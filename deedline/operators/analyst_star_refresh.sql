-- uses: analyst_star_build
